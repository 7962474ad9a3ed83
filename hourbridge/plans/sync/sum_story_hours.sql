SELECT work_order_id, CAST(8 * coalesce(sum(story_points), 0) AS DECIMAL(22, 4)) AS estimated_hours
FROM issues
WHERE work_order_id IS NOT NULL
GROUP BY work_order_id
