SELECT DISTINCT run_date, id FROM ${fetched_records} WHERE counted AND feed = 'time_entries' AND id IS NOT NULL
