WITH marked AS (
    SELECT *, epoch_us(created_on) - lag(epoch_us(created_on)) OVER (PARTITION BY user_id ORDER BY created_on) > 1800e6
                  AS starts
    FROM time_entries)
SELECT user_id, min(created_on) AS session_start, max(created_on) AS session_end, count(*) AS entries,
       CAST(sum(hours) AS DECIMAL(22, 4)) AS hours, min(spent_on) AS earliest_spent_on
FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY user_id ORDER BY created_on) AS sitting FROM marked)
GROUP BY user_id, sitting
