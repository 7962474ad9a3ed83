WITH marked AS (
    SELECT *, CAST(content IS DISTINCT FROM lag(content) OVER (PARTITION BY id ORDER BY run_date) AS INT) AS starts
    FROM (SELECT *, struct_pack(*COLUMNS(* EXCLUDE (run_date))) AS content FROM ${scan_time_entries})),
versions AS (
    SELECT id, version, min(run_date) AS valid_from, max(run_date) AS last_seen,
           issue_id, user_name, activity_id, hours, comments, spent_on
    FROM (SELECT *, CAST(sum(starts) OVER (PARTITION BY id ORDER BY run_date) AS INT) AS version FROM marked)
    GROUP BY ALL)
SELECT id, version, valid_from, last_seen, lead(valid_from) OVER (PARTITION BY id ORDER BY version) AS valid_to,
       issue_id, user_name, activity_id, hours, comments, spent_on
FROM versions
