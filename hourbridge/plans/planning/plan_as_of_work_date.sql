WITH notes AS MATERIALIZED (FROM ${plan_change_history}),
found AS (
    SELECT l.ledger_id, l.work_date IS NOT NULL AND w.work_order_id IS NOT NULL AS known, w.planned_hours,
           (SELECT n FROM notes n WHERE n.work_order_id = l.work_order_id AND n.changed_on <= l.work_date
            ORDER BY changed_on DESC, note_no DESC LIMIT 1) AS in_force,
           (SELECT n FROM notes n WHERE n.work_order_id = l.work_order_id
            ORDER BY changed_on, note_no LIMIT 1) AS earliest
    FROM work_ledger l LEFT JOIN work_orders w ON w.work_order_id = l.work_order_id)
SELECT ledger_id,
       CASE WHEN NOT known THEN 'unknown' WHEN in_force IS NOT NULL THEN 'note'
            WHEN earliest IS NOT NULL THEN 'before_first_note' ELSE 'current' END AS basis,
       in_force.changed_on AS plan_since,
       CASE basis WHEN 'note' THEN in_force.new_hours WHEN 'before_first_note' THEN earliest.old_hours
                  WHEN 'current' THEN planned_hours END AS plan_hours
FROM found
