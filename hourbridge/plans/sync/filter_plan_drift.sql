SELECT work_order_id, CAST(planned_hours AS DECIMAL(22, 4)) AS planned_hours,
       CAST(new_plan AS DECIMAL(22, 4)) AS new_planned_hours
FROM ${estimated_work_orders}
WHERE estimate > 0 AND new_plan <> old_plan
