-- The landed rows, and an unanswered request for each announced listing.
FROM feed_pages
UNION ALL BY NAME
SELECT DISTINCT run_date, feed, listing_id FROM run_listings
