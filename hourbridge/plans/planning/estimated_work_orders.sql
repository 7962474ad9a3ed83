-- Work orders with their estimate, exact and rounded half to even, and the opening of a note on them.
SELECT w.*, coalesce(planned_hours, 0) AS old_plan, coalesce(8 * points, 0) AS estimate,
       CAST(CASE WHEN estimate - floor(estimate) = 0.5 THEN floor(estimate) + abs(floor(estimate) % 2)
                 ELSE round(estimate) END AS BIGINT) AS new_plan,
       '01.02.2024 Обновление планируемых часов. Было - ' || rtrim(rtrim(CAST(old_plan AS TEXT), '0'), '.')
           || ' Стало ' AS opening
FROM work_orders w
LEFT JOIN (SELECT work_order_id, sum(story_points) AS points FROM issues GROUP BY ALL) USING (work_order_id)
