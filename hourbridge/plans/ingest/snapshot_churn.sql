WITH scanned AS MATERIALIZED (
    SELECT 'users' AS feed, run_date, id, to_json(struct_pack(*COLUMNS(* EXCLUDE (run_date)))) AS content
    FROM ${scan_users}
    UNION ALL
    SELECT 'issues', run_date, id, to_json(struct_pack(*COLUMNS(* EXCLUDE (run_date)))) FROM ${scan_issues}
    UNION ALL
    SELECT 'time_entries', run_date, id, to_json(struct_pack(*COLUMNS(* EXCLUDE (run_date))))
    FROM ${scan_time_entries}),
steps AS (
    SELECT unnest(['users', 'issues', 'time_entries']) AS feed, *
    FROM (SELECT run_date, lag(run_date) OVER (ORDER BY run_date) AS previous_run FROM feed_pages GROUP BY run_date)
    WHERE previous_run IS NOT NULL),
pairs AS (
    SELECT t.feed, t.run_date, t.previous_run, s.id,
           max(s.content) FILTER (s.run_date = t.run_date) AS now,
           max(s.content) FILTER (s.run_date = t.previous_run) AS was
    FROM steps t LEFT JOIN scanned s ON s.feed = t.feed AND s.run_date IN (t.run_date, t.previous_run)
    GROUP BY ALL),
complete AS (SELECT feed, list(run_date) AS runs FROM ${landed_completeness} WHERE feed_complete GROUP BY feed)
SELECT feed, run_date, previous_run,
       count(now) FILTER (was IS NULL) AS added, count(was) FILTER (now IS NULL) AS dropped,
       count(*) FILTER (now <> was) AS changed, count(*) FILTER (now = was) AS unchanged,
       coalesce(list_has_all(runs, [run_date, previous_run]), false) AS trusted
FROM pairs LEFT JOIN complete USING (feed)
GROUP BY ALL
