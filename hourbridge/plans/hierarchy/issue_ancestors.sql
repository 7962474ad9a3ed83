-- Each issue of the newest run with itself and all its ancestors, at their distance.
WITH RECURSIVE listed AS MATERIALIZED (
    SELECT DISTINCT ON (id) id, parent_id, work_order_id
    FROM ${checked_issues}
    WHERE counted AND id IS NOT NULL AND run_date = ${newest_run}
    ORDER BY listing_id DESC, page_offset DESC, position DESC),
walk(issue_id, ancestor_id, parent_id, work_order_id, path) AS (
    SELECT id, id, parent_id, work_order_id, [id] FROM listed
    UNION ALL
    SELECT w.issue_id, p.id, p.parent_id, p.work_order_id, list_append(w.path, p.id)
    FROM walk w JOIN listed p ON p.id = w.parent_id
    WHERE NOT list_contains(w.path, p.id))
SELECT issue_id, ancestor_id, work_order_id, CAST(len(path) - 1 AS INT) AS distance,
       coalesce(parent_id NOT IN (SELECT id FROM listed), true) AS is_root
FROM walk
