WITH newest AS (SELECT DISTINCT ON (id) * FROM ${scan_time_entries} ORDER BY run_date DESC),
gone AS (
    SELECT t.run_date, n.id FROM newest n JOIN ${trusted_entry_runs} t ON t.run_date > n.run_date
    EXCEPT FROM ${listed_entry_ids}),
bookings AS (SELECT source_entry_id AS id, count(*) AS n, min(ledger_id) AS first_id FROM work_ledger GROUP BY ALL)
SELECT newest.* EXCLUDE (run_date), id IN (SELECT id FROM gone) AS deleted, coalesce(n = 1, false) AS posted,
       CASE WHEN n = 1 THEN first_id ELSE 0 END AS ledger_id, false AS retracted, coalesce(n, 0) AS ledger_rows
FROM newest LEFT JOIN bookings USING (id)
