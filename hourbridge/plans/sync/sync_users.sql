WITH merged AS MATERIALIZED (
    SELECT id,
           CASE WHEN s.id IS NULL OR f.login <> coalesce(s.login, '') THEN f.login ELSE s.login END AS login,
           CASE WHEN s.id IS NULL OR f.firstname <> coalesce(s.firstname, '') THEN f.firstname
                ELSE s.firstname END AS firstname,
           CASE WHEN s.id IS NULL OR f.lastname <> coalesce(s.lastname, '') THEN f.lastname
                ELSE s.lastname END AS lastname,
           CASE WHEN s.id IS NULL OR f.mail <> coalesce(s.mail, '') THEN f.mail ELSE s.mail END AS mail,
           coalesce(s.employee_id, 0) AS employee_id
    FROM tracker_users s FULL JOIN (FROM ${scan_users} WHERE run_date = ${newest_run}) f USING (id)),
links AS (WITH tracker_users AS (FROM merged) FROM ${link_identities})
SELECT m.* REPLACE (
    CASE WHEN 'users' IN (SELECT feed FROM ${complete_newest_feeds}) THEN l.employee_id
         ELSE m.employee_id END AS employee_id)
FROM merged m JOIN links l USING (id)
