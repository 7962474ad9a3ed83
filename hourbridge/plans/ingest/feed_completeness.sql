WITH announced AS (FROM ${announced_pages})
FROM (WITH feed_pages AS (FROM announced) FROM ${landed_completeness})
