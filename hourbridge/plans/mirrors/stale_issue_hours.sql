SELECT work_order_id, count(*) FILTER (stale) AS stale_issues,
       CAST(8 * coalesce(sum(story_points) FILTER (stale), 0) AS DECIMAL(22, 4)) AS stale_hours,
       CAST(8 * coalesce(sum(story_points) FILTER (NOT stale), 0) AS DECIMAL(22, 4)) AS fresh_hours
FROM (
    SELECT *, id NOT IN (
        SELECT id FROM ${checked_issues}
        WHERE counted AND NOT skipped AND id IS NOT NULL AND run_date = ${newest_run}) AS stale
    FROM issues)
WHERE work_order_id IS NOT NULL
  AND (SELECT bool_and(complete) FROM ${landed_completeness} WHERE feed = 'issues' AND run_date = ${newest_run})
GROUP BY work_order_id
HAVING bool_or(stale)
