WITH newest AS (
    SELECT DISTINCT ON (id) id, work_order_id, story_points
    FROM ${checked_issues}
    WHERE reason IS NULL AND NOT skipped
    ORDER BY run_date DESC, listing_id DESC, page_offset DESC, fetch_id DESC, position DESC)
SELECT work_order_id, count(*) AS issues, CAST(8 * coalesce(sum(story_points), 0) AS DECIMAL(22, 4)) AS estimated_hours
FROM (FROM newest UNION ALL FROM issues WHERE id NOT IN (SELECT id FROM newest))
WHERE work_order_id IS NOT NULL
GROUP BY work_order_id
