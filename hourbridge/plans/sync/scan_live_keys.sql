SELECT id FROM ${listed_entry_ids} WHERE run_date = ${newest_run}
