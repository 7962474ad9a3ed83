WITH edited AS (
    SELECT e.id, l.*, coalesce(i.work_order_id, l.work_order_id) AS new_order, e.spent_on, e.hours AS new_hours
    FROM time_entries e
    JOIN work_ledger l ON l.ledger_id = e.ledger_id
    LEFT JOIN issues i ON i.id = e.issue_id
    WHERE e.posted AND NOT e.deleted
      AND (l.work_order_id IS DISTINCT FROM new_order OR l.work_date IS DISTINCT FROM e.spent_on
           OR l.hours IS DISTINCT FROM e.hours))
SELECT id AS entry_id, 'reverse' AS kind, ledger_id, work_order_id, work_date,
       CAST(-coalesce(hours, 0) AS DECIMAL(12, 4)) AS hours
FROM edited
UNION ALL
SELECT id, 'rebook', ledger_id, new_order, spent_on, new_hours FROM edited
