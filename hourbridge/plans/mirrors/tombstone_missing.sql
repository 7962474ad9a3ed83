WITH missing AS (
    SELECT id, min(run_date) AS missing_since
    FROM (SELECT unnest((SELECT list(run_date) FROM ${trusted_entry_runs})) AS run_date, id FROM time_entries
          EXCEPT FROM ${listed_entry_ids})
    GROUP BY id)
SELECT id, e.deleted OR missing_since IS NOT NULL AS deleted,
       NOT e.deleted AND missing_since IS NOT NULL AS newly_deleted,
       missing_since
FROM time_entries e LEFT JOIN missing USING (id)
