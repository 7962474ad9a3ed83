SELECT run_date, feed, listing_id, page_offset, position, fetch_id, id AS record_id
FROM ${fetched_records}
WHERE counted
