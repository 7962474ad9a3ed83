WITH changes AS MATERIALIZED (FROM ${synced_ledger_changes})
SELECT *
FROM (FROM work_ledger UNION ALL SELECT * EXCLUDE (step) FROM changes WHERE step = 'postings')
WHERE ledger_id NOT IN (SELECT ledger_id FROM changes WHERE step = 'retractions')
