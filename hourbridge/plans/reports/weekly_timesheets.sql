WITH days AS (
    SELECT s.employee_id, e.spent_on, isodow(e.spent_on) AS weekday, sum(e.hours) AS hours
    FROM time_entries e JOIN tracker_users u ON u.id = e.user_id JOIN employees s ON s.employee_id = u.employee_id
    WHERE NOT e.deleted
    GROUP BY ALL)
SELECT employee_id, CAST(date_trunc('week', spent_on) AS DATE) AS week_start,
       CAST(sum(if(weekday = 1, hours, 0)) AS DECIMAL(22, 4)) AS mon,
       CAST(sum(if(weekday = 2, hours, 0)) AS DECIMAL(22, 4)) AS tue,
       CAST(sum(if(weekday = 3, hours, 0)) AS DECIMAL(22, 4)) AS wed,
       CAST(sum(if(weekday = 4, hours, 0)) AS DECIMAL(22, 4)) AS thu,
       CAST(sum(if(weekday = 5, hours, 0)) AS DECIMAL(22, 4)) AS fri,
       CAST(sum(if(weekday = 6, hours, 0)) AS DECIMAL(22, 4)) AS sat,
       CAST(sum(if(weekday = 7, hours, 0)) AS DECIMAL(22, 4)) AS sun, CAST(sum(hours) AS DECIMAL(22, 4)) AS total_hours,
       CAST(greatest(sum(hours) - 40, 0) AS DECIMAL(22, 4)) AS overtime_hours,
       CAST(count(*) FILTER (hours > 24) AS INT) AS impossible_days
FROM days
GROUP BY 1, 2
