-- What a whole sync does to the ledger: its postings, and the ledger_id of each entry that it retracts.
WITH gate AS MATERIALIZED (SELECT ${newest_run} IN (FROM ${trusted_entry_runs}) AS trusted),
new_users AS MATERIALIZED (FROM ${sync_users}),
new_issues AS MATERIALIZED (FROM ${sync_issues}),
merged AS MATERIALIZED (FROM ${tombstoned_entries}),
postings AS MATERIALIZED (
    WITH time_entries AS (FROM merged), tracker_users AS (FROM new_users), issues AS (FROM new_issues)
    FROM ${post_to_ledger} WHERE (FROM gate)),
enlarged AS (FROM work_ledger UNION ALL FROM postings),
flagged AS (
    WITH time_entries AS (FROM merged), work_ledger AS (FROM enlarged WHERE (FROM gate)) FROM ${flagged_entries}),
retractions AS (WITH time_entries AS (FROM flagged), issues AS (FROM new_issues) FROM ${entries_to_retract})
SELECT 'postings' AS step, * FROM postings
UNION ALL BY NAME
SELECT 'retractions' AS step, ledger_id FROM retractions
