SELECT u.id, CASE WHEN u.employee_id = 0 THEN coalesce(max(e.employee_id), 0) ELSE u.employee_id END AS employee_id,
       u.employee_id = 0 AND coalesce(max(e.employee_id), 0) <> 0 AS newly_linked
FROM tracker_users u
LEFT JOIN employees e ON lower(rtrim(e.email, ' ')) = lower(rtrim(u.mail, ' ')) AND rtrim(e.email, ' ') <> ''
     AND NOT e.dismissed
GROUP BY u.id, u.employee_id
