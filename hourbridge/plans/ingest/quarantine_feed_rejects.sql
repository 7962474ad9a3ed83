SELECT fetch_id, -1 AS position, run_date, feed, CAST(NULL AS BIGINT) AS record_id, problem AS reason, NULL AS raw_value
FROM ${landed_fetches}
WHERE problem IS NOT NULL
UNION ALL
SELECT fetch_id, position, run_date, feed, id, reason, raw_value
FROM (FROM ${checked_users} UNION ALL BY NAME FROM ${checked_issues} UNION ALL BY NAME FROM ${checked_entries})
WHERE counted AND reason IS NOT NULL
