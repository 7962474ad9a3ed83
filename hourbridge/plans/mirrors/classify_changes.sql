SELECT feed, id, CASE WHEN bool_or(change = 'update') THEN 'update' ELSE min(change) END AS change
FROM ${compared_cells}
GROUP BY feed, id
