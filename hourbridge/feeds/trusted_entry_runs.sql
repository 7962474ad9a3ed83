-- The runs whose time entry feed is complete and not empty.
SELECT run_date
FROM ${landed_completeness}
WHERE feed = 'time_entries'
GROUP BY run_date
HAVING bool_and(complete) AND sum(records) > 0
