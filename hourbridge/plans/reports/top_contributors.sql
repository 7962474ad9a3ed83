WITH people AS (
    SELECT work_order_id, nullif(lower(trim(who, ' ')), '') AS person,
           CAST(coalesce(sum(hours), 0) AS DECIMAL(22, 4)) AS hours
    FROM work_ledger WHERE work_order_id IS NOT NULL GROUP BY 1, 2)
SELECT work_order_id, CAST(row_number() OVER (PARTITION BY work_order_id ORDER BY hours DESC, person) AS INT) AS place,
       person, hours, CASE WHEN total > 0 THEN CAST(hours AS DOUBLE) / CAST(total AS DOUBLE) END AS share
FROM (SELECT *, sum(hours) OVER (PARTITION BY work_order_id) AS total FROM people)
WHERE person IS NOT NULL
QUALIFY place <= 3
