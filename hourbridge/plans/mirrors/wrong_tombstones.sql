SELECT id, runs_seen, last_seen, last_seen = ${newest_run} AS in_latest_run, hours,
       CASE WHEN ledger_id <= 0 THEN 'never_posted'
            WHEN ledger_id IN (SELECT ledger_id FROM work_ledger) THEN 'still_booked'
            ELSE 'removed' END AS ledger_effect
FROM time_entries
JOIN (SELECT id, count(*) AS runs_seen, max(run_date) AS last_seen FROM ${listed_entry_ids} GROUP BY id) USING (id)
WHERE deleted
