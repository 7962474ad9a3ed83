SELECT e.id, e.issue_id, e.spent_on, e.hours, e.activity_id, i.work_order_id, i.story_points, u.login,
       s.employee_id, s.user_name AS employee_name, s.dismissed
FROM time_entries e
JOIN issues i ON i.id = e.issue_id
LEFT JOIN tracker_users u ON u.id = e.user_id
LEFT JOIN employees s ON s.employee_id = u.employee_id
WHERE NOT e.deleted AND i.work_order_id IS NOT NULL
