WITH fresh AS (SELECT id, work_order_id, story_points FROM ${scan_issues} WHERE run_date = ${newest_run})
SELECT * FROM fresh
UNION ALL
SELECT * FROM issues WHERE id NOT IN (SELECT id FROM fresh)
