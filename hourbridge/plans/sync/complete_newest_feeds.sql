SELECT feed, sum(records) > 0 AS has_records
FROM ${landed_completeness}
WHERE feed_complete AND run_date = ${newest_run}
GROUP BY feed
