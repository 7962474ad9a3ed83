WITH pages AS (
    SELECT run_date, feed, listing_id, max(total_count) FILTER (page_offset = 0) AS total_count,
           list(page_offset) AS offsets
    FROM ${readable_fetches} WHERE counted GROUP BY ALL),
contents AS (
    SELECT run_date, feed, listing_id, count(*) AS listed, count(DISTINCT record_id) AS ids
    FROM ${explode_xml_pages} GROUP BY ALL),
listings AS (
    SELECT run_date, feed, listing_id, total_count,
           CASE WHEN total_count IS NOT NULL THEN greatest(1, (total_count + 99) // 100) END AS expected_pages,
           expected_pages - len(list_intersect(offsets, range(0, expected_pages * 100, 100))) AS missing_pages,
           coalesce(listed, 0) AS records, coalesce(ids, 0) AS distinct_ids,
           coalesce(missing_pages = 0 AND distinct_ids = total_count, false) AS complete
    FROM (SELECT DISTINCT run_date, feed, listing_id FROM feed_pages)
    LEFT JOIN pages USING (run_date, feed, listing_id)
    LEFT JOIN contents USING (run_date, feed, listing_id))
SELECT *, bool_and(complete) OVER (PARTITION BY run_date, feed) AS feed_complete FROM listings
