SELECT ledger_id, month_start, work_order_id, hours, n / ceil(n / 50) AS weight
FROM (
    SELECT *, CAST(date_trunc('month', work_date) AS DATE) AS month_start,
           count(*) OVER (PARTITION BY month_start) AS n,
           row_number() OVER (PARTITION BY month_start ORDER BY sha256('audit:' || ledger_id), ledger_id) AS place
    FROM work_ledger)
WHERE place <= ceil(n / 50)
