WITH listings AS (
    SELECT run_date, feed, listing_id, count(*) AS fetches, count(problem) AS failed_fetches,
           arg_max(greatest(1, (total_count + 99) // 100), fetch_id)
               FILTER (problem IS NULL AND page_offset = 0) AS expected_pages,
           coalesce(list(DISTINCT page_offset) FILTER (problem IS NULL), []) AS offsets,
           max(fetched_at) AS last_fetched_at
    FROM ${landed_fetches}
    GROUP BY ALL)
SELECT run_date, feed, listing_id, fetches, failed_fetches, expected_pages, len(offsets) AS pages_landed,
       coalesce(list_has_all(offsets, range(0, expected_pages * 100, 100)), false) AS all_landed, last_fetched_at
FROM listings
