WITH announced AS MATERIALIZED (FROM ${announced_pages} WHERE run_date = ${newest_run})
FROM (WITH feed_pages AS (FROM announced) FROM ${sync_all})
