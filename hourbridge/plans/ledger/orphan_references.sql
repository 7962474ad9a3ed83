WITH dangling(reference, missing_id) AS (
    SELECT 'time_entries.issue_id', issue_id FROM time_entries WHERE issue_id NOT IN (SELECT id FROM issues)
    UNION ALL
    SELECT 'time_entries.user_id', user_id FROM time_entries WHERE user_id NOT IN (SELECT id FROM tracker_users)
    UNION ALL
    SELECT 'time_entries.ledger_id', ledger_id FROM time_entries
    WHERE NOT retracted AND ledger_id NOT IN (SELECT ledger_id FROM work_ledger)
    UNION ALL
    SELECT 'tracker_users.employee_id', employee_id FROM tracker_users
    WHERE employee_id NOT IN (SELECT employee_id FROM employees)
    UNION ALL
    SELECT 'issues.work_order_id', work_order_id
    FROM issues WHERE work_order_id NOT IN (SELECT work_order_id FROM work_orders)
    UNION ALL
    SELECT 'work_ledger.work_order_id', work_order_id FROM work_ledger
    WHERE work_order_id NOT IN (SELECT work_order_id FROM work_orders)
    UNION ALL
    SELECT 'work_ledger.source_entry_id', source_entry_id FROM work_ledger
    WHERE source_entry_id NOT IN (SELECT id FROM time_entries))
SELECT reference, missing_id, count(*) AS referring_rows FROM dangling WHERE missing_id <> 0 GROUP BY ALL
