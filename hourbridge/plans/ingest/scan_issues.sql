SELECT DISTINCT ON (run_date, id) run_date, id, work_order_id, story_points
FROM ${checked_issues}
WHERE counted AND reason IS NULL AND NOT skipped
ORDER BY listing_id DESC, page_offset DESC, position DESC
