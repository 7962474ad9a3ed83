WITH gate AS MATERIALIZED (SELECT ${newest_run} IN (FROM ${trusted_entry_runs}) AS trusted),
merged AS MATERIALIZED (FROM ${tombstoned_entries}),
enlarged AS (WITH time_entries AS (FROM merged) FROM work_ledger UNION ALL FROM ${post_to_ledger}),
flagged AS (WITH time_entries AS (FROM merged), work_ledger AS (FROM enlarged) FROM ${flagged_entries})
SELECT * FROM flagged WHERE (FROM gate)
UNION ALL
SELECT * FROM merged WHERE NOT (FROM gate)
