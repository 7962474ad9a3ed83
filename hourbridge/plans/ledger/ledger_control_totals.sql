WITH amounts AS (
    SELECT i.work_order_id, e.spent_on AS day, e.hours, 'tracker' AS side
    FROM time_entries e JOIN issues i ON i.id = e.issue_id
    WHERE NOT e.deleted AND i.work_order_id IS NOT NULL
    UNION ALL
    SELECT work_order_id, work_date, hours,
           CASE WHEN source_entry_id IS NOT NULL OR ends_with(notes, ' Импортировано из трекера. ') THEN 'imported'
                ELSE 'manual' END
    FROM work_ledger)
SELECT work_order_id, CAST(date_trunc('month', day) AS DATE) AS month_start,
       CAST(coalesce(sum(hours) FILTER (side = 'tracker'), 0) AS DECIMAL(22, 4)) AS tracker_hours,
       CAST(coalesce(sum(hours) FILTER (side = 'imported'), 0) AS DECIMAL(22, 4)) AS imported_hours,
       CAST(coalesce(sum(hours) FILTER (side = 'manual'), 0) AS DECIMAL(22, 4)) AS manual_hours,
       CAST(tracker_hours - imported_hours AS DECIMAL(22, 4)) AS difference
FROM amounts
GROUP BY 1, 2
