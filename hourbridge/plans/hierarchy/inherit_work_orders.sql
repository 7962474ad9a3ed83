WITH ancestors AS MATERIALIZED (FROM ${issue_ancestors}),
nearest AS (SELECT DISTINCT ON (issue_id) * FROM ancestors WHERE work_order_id IS NOT NULL ORDER BY distance)
SELECT i.issue_id, n.ancestor_id, n.work_order_id, n.distance,
       (SELECT CAST(coalesce(sum(hours), 0) AS DECIMAL(22, 4)) FROM time_entries e
        WHERE e.issue_id = i.issue_id AND NOT deleted AND NOT posted) AS unposted_hours
FROM ancestors i LEFT JOIN nearest n ON n.issue_id = i.issue_id
WHERE i.distance = 0 AND i.work_order_id IS NULL
