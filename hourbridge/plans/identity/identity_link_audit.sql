WITH staff AS (SELECT *, nullif(lower(rtrim(email, ' ')), '') AS address FROM employees),
accounts AS (
    SELECT u.id, u.employee_id, u.address, count(s.employee_id) AS matches,
           count(*) FILTER (NOT s.dismissed) AS active_matches
    FROM (SELECT *, nullif(lower(rtrim(mail, ' ')), '') AS address FROM tracker_users) u
    LEFT JOIN staff s USING (address)
    GROUP BY ALL)
SELECT a.id,
       CASE WHEN a.employee_id <> 0 AND s.employee_id IS NULL THEN 'unknown_employee'
            WHEN a.employee_id <> 0 AND s.dismissed IS DISTINCT FROM false THEN 'inactive_employee'
            WHEN a.employee_id <> 0 AND a.address = s.address THEN 'ok'
            WHEN a.employee_id <> 0 THEN 'address_differs'
            WHEN a.address IS NULL THEN 'no_address'
            WHEN active_matches = 1 THEN 'linkable'
            WHEN active_matches > 1 THEN 'ambiguous'
            WHEN matches > 0 THEN 'only_inactive'
            ELSE 'no_match' END AS status,
       active_matches,
       (SELECT CAST(coalesce(sum(hours), 0) AS DECIMAL(22, 4))
        FROM time_entries WHERE user_id = a.id AND NOT deleted) AS live_hours
FROM accounts a LEFT JOIN staff s ON s.employee_id = a.employee_id
