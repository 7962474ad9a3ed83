SELECT id, coalesce(f.issue_id, s.issue_id) AS issue_id, coalesce(f.user_id, s.user_id) AS user_id,
       CASE WHEN s.id IS NULL OR f.user_name <> coalesce(s.user_name, '') THEN f.user_name
            ELSE s.user_name END AS user_name,
       coalesce(f.activity_id, s.activity_id) AS activity_id,
       CASE WHEN s.id IS NULL OR f.activity_name <> coalesce(s.activity_name, '') THEN f.activity_name
            ELSE s.activity_name END AS activity_name,
       coalesce(f.hours, s.hours) AS hours,
       CASE WHEN s.id IS NULL OR f.comments <> coalesce(s.comments, '') THEN f.comments ELSE s.comments END AS comments,
       coalesce(f.spent_on, s.spent_on) AS spent_on, coalesce(f.created_on, s.created_on) AS created_on,
       coalesce(f.updated_on, s.updated_on) AS updated_on, coalesce(s.deleted, false) AS deleted,
       coalesce(s.posted, false) AS posted, coalesce(s.ledger_id, 0) AS ledger_id,
       coalesce(s.retracted, false) AS retracted
FROM time_entries s FULL JOIN (FROM ${scan_time_entries} WHERE run_date = ${newest_run}) f USING (id)
