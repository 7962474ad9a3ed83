WITH states AS (
    SELECT e.*,
           CASE WHEN e.deleted THEN
                    CASE WHEN e.retracted THEN 'retracted' WHEN e.ledger_id <= 0 THEN 'deleted_unposted'
                         WHEN i.id IS NOT NULL THEN 'to_retract' ELSE 'retraction_blocked' END
                WHEN e.posted THEN 'posted'
                WHEN EXISTS (FROM work_ledger l WHERE l.source_entry_id = e.id) THEN 'flag_lost'
                WHEN i.work_order_id IS NOT NULL THEN 'to_post'
                WHEN i.id IS NOT NULL THEN 'no_work_order'
                WHEN e.issue_id = 0 THEN 'no_issue'
                ELSE 'issue_not_mirrored' END AS state
    FROM time_entries e LEFT JOIN issues i ON i.id = e.issue_id)
SELECT CAST(date_trunc('month', spent_on) AS DATE) AS month_start, state, count(*) AS entries,
       CAST(sum(hours) AS DECIMAL(22, 4)) AS hours, min(created_on) AS oldest_created_on
FROM states
GROUP BY ALL
