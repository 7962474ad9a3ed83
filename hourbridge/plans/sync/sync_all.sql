WITH synced_issues AS MATERIALIZED (FROM ${sync_issues}),
changed(step) AS MATERIALIZED (
    SELECT CASE feed WHEN 'time_entries' THEN 'entries' ELSE feed END
    FROM ${classify_changes} WHERE change IN ('insert', 'update')
    UNION ALL
    SELECT 'links' FROM ${sync_users} n
    LEFT JOIN tracker_users o USING (id) WHERE n.employee_id <> coalesce(o.employee_id, 0)
    UNION ALL
    SELECT 'tombstones' FROM ${tombstoned_entries} n JOIN time_entries o USING (id) WHERE n.deleted AND NOT o.deleted
    UNION ALL
    SELECT step FROM ${synced_ledger_changes}
    UNION ALL
    SELECT 'plans' FROM (WITH issues AS (FROM synced_issues) FROM ${reconcile_planned_hours}) WHERE changed),
steps AS (
    SELECT unnest([1, 1, 2, 3, 3, 3, 4, 5]) AS stage,
           unnest(['users', 'links', 'issues', 'entries', 'tombstones', 'postings', 'retractions', 'plans']) AS step,
           unnest([if(users_ok, 'ok', 'failed'), if(users_ok, 'ok', 'skipped'), if(issues_ok, 'ok', 'failed'),
                   if(entries_ok, 'ok', 'failed'), if(trusted, 'ok', if(entries_ok, 'failed', 'skipped')),
                   if(trusted, 'ok', 'skipped'), 'ok', 'ok']) AS status
    FROM (
        SELECT bool_or(feed = 'users') AS users_ok, bool_or(feed = 'issues') AS issues_ok,
               bool_or(feed = 'time_entries') AS entries_ok, bool_or(feed = 'time_entries' AND has_records) AS trusted
        FROM ${complete_newest_feeds}))
SELECT *, (SELECT count(*) FROM changed WHERE changed.step = steps.step) AS changed_rows FROM steps
