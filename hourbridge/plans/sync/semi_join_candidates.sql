SELECT employee_id, email, user_name
FROM employees
WHERE NOT dismissed AND rtrim(email, ' ') <> ''
  AND lower(rtrim(email, ' ')) IN (SELECT lower(rtrim(mail, ' ')) FROM tracker_users u WHERE u.employee_id = 0)
