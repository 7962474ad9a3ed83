-- The database chooses the new keys, so here they are those of a sync on files.
WITH changes AS MATERIALIZED (FROM ${synced_ledger_changes}),
enlarged AS MATERIALIZED (FROM work_ledger UNION ALL SELECT * EXCLUDE (step) FROM changes WHERE step = 'postings'),
trusted AS MATERIALIZED (SELECT ${newest_run} IN (FROM ${trusted_entry_runs})),
merged AS MATERIALIZED (FROM ${tombstoned_entries}),
flagged AS MATERIALIZED (
    WITH time_entries AS (FROM merged), work_ledger AS (FROM enlarged WHERE (FROM trusted)) FROM ${flagged_entries}),
new_issues AS MATERIALIZED (FROM ${sync_issues}),
plans AS (WITH issues AS (FROM new_issues) FROM ${reconcile_planned_hours})
SELECT l.*, old.ledger_id AS old_ledger_id,
       (SELECT min(id) FROM flagged f WHERE f.posted AND f.ledger_id = l.ledger_id) AS claimed_by,
       CAST(p.planned_hours AS DECIMAL(22, 4)) AS planned_hours
FROM enlarged l
LEFT JOIN work_ledger old ON old.ledger_id = l.ledger_id
LEFT JOIN plans p ON p.work_order_id = l.work_order_id
WHERE l.ledger_id NOT IN (SELECT ledger_id FROM changes WHERE step = 'retractions')
