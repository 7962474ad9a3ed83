WITH RECURSIVE people AS (
    SELECT 'user' AS kind, id AS member_id, nullif(lower(rtrim(mail, ' ')), '') AS address,
           nullif(lower(rtrim(login, ' ')), '') AS name, nullif(employee_id, 0) AS link
    FROM tracker_users
    UNION ALL
    SELECT 'employee', employee_id, nullif(lower(rtrim(email, ' ')), ''), nullif(lower(rtrim(user_name, ' ')), ''),
           employee_id
    FROM employees),
ties(from_kind, from_id, to_kind, to_id) AS (
    SELECT a.kind, a.member_id, b.kind, b.member_id FROM people a JOIN people b ON a.address = b.address
    UNION SELECT a.kind, a.member_id, b.kind, b.member_id
    FROM people a JOIN people b ON a.name = b.name AND a.kind <> b.kind
    UNION SELECT a.kind, a.member_id, b.kind, b.member_id
    FROM people a JOIN people b ON a.link = b.link AND a.kind <> b.kind),
reach(kind, member_id, other_kind, other_id) AS (
    SELECT kind, member_id, kind, member_id FROM people
    UNION
    SELECT kind, member_id, to_kind, to_id FROM reach JOIN ties ON from_kind = other_kind AND from_id = other_id)
SELECT kind, member_id, min(other_id) FILTER (other_kind = 'user') AS first_user_id,
       min(other_id) FILTER (other_kind = 'employee') AS first_employee_id, count(*) AS members
FROM reach
GROUP BY kind, member_id
