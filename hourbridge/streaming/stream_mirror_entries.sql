WITH newest AS (
    SELECT DISTINCT ON (id)
           id, issue_id, user_id, user_name, activity_id, activity_name, hours, comments, spent_on, created_on,
           updated_on
    FROM ${checked_entries}
    WHERE reason IS NULL
    ORDER BY run_date DESC, listing_id DESC, page_offset DESC, fetch_id DESC, position DESC)
SELECT n.*, coalesce(s.deleted, false) AS deleted, coalesce(s.posted, false) AS posted,
       coalesce(s.ledger_id, 0) AS ledger_id, coalesce(s.retracted, false) AS retracted
FROM newest n LEFT JOIN time_entries s USING (id)
UNION ALL
SELECT * FROM time_entries WHERE id NOT IN (SELECT id FROM newest)
