SELECT user_id, month_start, count(*) AS entries, CAST(sum(amount) AS DECIMAL(22, 4)) AS hours,
       CAST(sum(if(created >= month_end, amount, 0)) AS DECIMAL(22, 4)) AS late_hours,
       CAST(sum(if(created < month_end AND updated >= month_end, amount, 0)) AS DECIMAL(22, 4)) AS edited_hours,
       CAST(max(CAST(created AS DATE) - spent_on) AS INT) AS max_lag_days
FROM (
    SELECT user_id, spent_on, hours AS amount, CAST(date_trunc('month', spent_on) AS DATE) AS month_start,
           month_start + INTERVAL 1 MONTH AS month_end,
           make_timestamp(epoch_us(created_on)) AS created, make_timestamp(epoch_us(updated_on)) AS updated
    FROM time_entries WHERE NOT deleted)
GROUP BY user_id, month_start
