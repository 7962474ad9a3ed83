SELECT work_order_id, CAST(CASE WHEN changed THEN new_plan ELSE planned_hours END AS DECIMAL(22, 4)) AS planned_hours,
       CASE WHEN changed THEN opening || new_plan || chr(10) || chr(13) || coalesce(progress_log, '')
            ELSE progress_log END AS progress_log,
       changed
FROM (SELECT *, estimate > 0 AND new_plan <> old_plan AS changed FROM ${estimated_work_orders})
