WITH pages AS (SELECT * FROM ${readable_fetches} WHERE counted),
requests AS (
    SELECT run_date, feed, listing_id, unnest(range(0, greatest(coalesce(total_count, 0), 1), 100)) AS page_offset
    FROM (SELECT DISTINCT run_date, feed, listing_id FROM feed_pages)
    LEFT JOIN (SELECT * FROM pages WHERE page_offset = 0) USING (run_date, feed, listing_id))
SELECT run_date, feed, listing_id, page_offset, body IS NOT NULL AS ok, sha256(body) AS body_sha256
FROM requests LEFT JOIN pages USING (run_date, feed, listing_id, page_offset)
