SELECT work_order_id, CAST(old_plan AS DECIMAL(12, 4)) AS planned_hours,
       CAST(estimate AS DECIMAL(22, 4)) AS estimated_hours,
       CAST(coalesce(booked, 0) AS DECIMAL(22, 4)) AS booked_hours,
       CAST(coalesce(pending, 0) AS DECIMAL(22, 4)) AS pending_hours,
       CAST(old_plan - booked_hours - pending_hours AS DECIMAL(22, 4)) AS remaining_hours,
       CASE WHEN NOT old_plan > 0 THEN 'unplanned' WHEN remaining_hours < 0 THEN 'over' ELSE 'within' END AS status,
       estimate > 0 AND new_plan <> old_plan AS plan_stale
FROM ${estimated_work_orders}
LEFT JOIN (SELECT work_order_id, sum(hours) AS booked FROM work_ledger GROUP BY ALL) USING (work_order_id)
LEFT JOIN (SELECT work_order_id, sum(hours) AS pending FROM ${post_to_ledger} GROUP BY ALL) USING (work_order_id)
