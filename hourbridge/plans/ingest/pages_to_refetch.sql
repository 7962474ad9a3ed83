WITH lacking AS (
    SELECT run_date, feed, listing_id, page_offset, count(fetch_id) AS failed_fetches
    FROM ${scan_paged_feed} LEFT JOIN ${landed_fetches} USING (run_date, feed, listing_id, page_offset)
    WHERE NOT ok
    GROUP BY ALL),
numbered AS (
    SELECT *, page_offset - 100 * row_number() OVER (PARTITION BY run_date, feed, listing_id ORDER BY page_offset) AS gap
    FROM lacking)
SELECT run_date, feed, listing_id, min(page_offset) AS first_offset, max(page_offset) AS last_offset,
       CAST(sum(failed_fetches) AS BIGINT) AS failed_fetches
FROM numbered
GROUP BY run_date, feed, listing_id, gap
