WITH booked AS (
    SELECT work_order_id, CAST(date_trunc('week', work_date) AS DATE) AS week_start, sum(hours) AS amount
    FROM work_ledger WHERE work_date IS NOT NULL GROUP BY ALL),
weeks AS (
    SELECT work_order_id,
           CAST(unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY)) AS DATE) AS week_start
    FROM booked GROUP BY work_order_id),
running AS (
    SELECT work_order_id, week_start, CAST(coalesce(amount, 0) AS DECIMAL(22, 4)) AS hours,
           CAST(sum(hours) OVER (PARTITION BY work_order_id ORDER BY week_start) AS DECIMAL(22, 4)) AS cumulative_hours,
           CAST(planned_hours - cumulative_hours AS DECIMAL(22, 4)) AS remaining_hours
    FROM weeks JOIN work_orders USING (work_order_id) LEFT JOIN booked USING (work_order_id, week_start))
SELECT *, week_start IS NOT DISTINCT FROM min(week_start) FILTER (remaining_hours < 0) OVER (PARTITION BY work_order_id)
              AS first_overrun
FROM running
