SELECT work_order_id,
       CAST(CASE WHEN new_plan > 32767 THEN planned_hours ELSE new_plan END AS DECIMAL(12, 4)) AS planned_hours,
       CASE WHEN new_plan > 32767 THEN progress_log
            WHEN progress_log IS NULL THEN ''
            ELSE opening || CASE WHEN estimate >= 1000 THEN '*' ELSE CAST(CAST(floor(estimate) AS BIGINT) AS TEXT) END
                 || chr(10) || chr(13) || progress_log END AS progress_log,
       CASE WHEN new_plan > 32767 THEN 'overflow' ELSE 'updated' END AS outcome
FROM ${estimated_work_orders}
WHERE estimate > 0 AND estimate <> old_plan
