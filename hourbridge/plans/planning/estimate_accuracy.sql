WITH actuals AS (
    SELECT i.id, i.story_points, CAST(sum(e.hours) AS DECIMAL(22, 4)) AS actual
    FROM issues i JOIN time_entries e ON e.issue_id = i.id
    WHERE i.story_points > 0 AND NOT e.deleted
    GROUP BY ALL),
ranked AS (
    SELECT *, count(*) OVER (PARTITION BY story_points ORDER BY actual) AS reached,
           count(*) OVER (PARTITION BY story_points) AS n
    FROM actuals)
SELECT story_points, count(*) AS issues, CAST(sum(actual) AS DECIMAL(22, 4)) AS total_hours,
       min(actual) FILTER (2 * reached >= n) AS median_hours, min(actual) FILTER (10 * reached >= 9 * n) AS p90_hours,
       count(*) FILTER (actual < 6 * story_points) AS under_estimate,
       count(*) FILTER (actual > 10 * story_points) AS over_estimate
FROM ranked
GROUP BY story_points
