-- The readable fetches; the last of a page is the counted one.
SELECT *, fetch_id = max(fetch_id) OVER (PARTITION BY run_date, feed, listing_id, page_offset) AS counted
FROM ${landed_fetches}
WHERE problem IS NULL
