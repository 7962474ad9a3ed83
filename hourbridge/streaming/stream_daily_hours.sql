SELECT i.work_order_id, e.spent_on, count(*) AS entries, CAST(sum(e.hours) AS DECIMAL(22, 4)) AS hours,
       count(*) FILTER (CAST(make_timestamp(epoch_us(e.created_on)) AS DATE) > e.spent_on + 7) AS late_entries
FROM time_entries e JOIN issues i ON i.id = e.issue_id
WHERE NOT e.deleted AND i.work_order_id IS NOT NULL
GROUP BY 1, 2
