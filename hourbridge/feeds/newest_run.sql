SELECT max(run_date) FROM feed_pages
