-- The merged time entries with the newest run's tombstones.
SELECT * REPLACE (
    deleted OR (${newest_run} IN (FROM ${trusted_entry_runs})
                AND id NOT IN (SELECT id FROM ${listed_entry_ids} WHERE run_date = ${newest_run})) AS deleted)
FROM ${upsert_snapshot}
