SELECT DISTINCT ON (run_date, id)
       run_date, id, issue_id, user_id, user_name, activity_id, activity_name, hours, comments,
       spent_on, created_on, updated_on
FROM ${checked_entries}
WHERE counted AND reason IS NULL
ORDER BY listing_id DESC, page_offset DESC, position DESC
