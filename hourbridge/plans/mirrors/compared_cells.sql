-- Stored cells beside those of the newest run. No scanned number or date is empty text, so a
-- stored null equals only an empty string.
WITH scanned AS (
    WITH tracker_users AS (FROM ${scan_users} WHERE run_date = ${newest_run}),
         issues AS (FROM ${scan_issues} WHERE run_date = ${newest_run}),
         time_entries AS (FROM ${scan_time_entries} WHERE run_date = ${newest_run})
    FROM ${stored_cells})
SELECT feed, id, column_name, stored.text AS old_value, scanned.text AS new_value,
       CASE WHEN stored.id IS NULL THEN 'insert' WHEN scanned.id IS NULL THEN 'absent'
            WHEN coalesce(stored.text, '') <> scanned.text THEN 'update' ELSE 'unchanged' END AS change
FROM ${stored_cells} stored FULL JOIN scanned USING (feed, id, column_name)
