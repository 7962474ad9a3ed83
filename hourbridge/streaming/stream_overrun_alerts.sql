SELECT *
FROM (
    SELECT work_order_id, unnest([80, 100, 150]) AS threshold, planned_hours, booked_hours
    FROM work_orders
    JOIN (SELECT work_order_id, CAST(sum(hours) AS DECIMAL(22, 4)) AS booked_hours FROM work_ledger GROUP BY 1)
         USING (work_order_id))
WHERE planned_hours > 0 AND 100 * booked_hours >= threshold * planned_hours
