SELECT id, hours, posted, EXISTS (FROM ${trusted_entry_runs} WHERE run_date = ${newest_run}) AS trusted
FROM time_entries
WHERE NOT deleted AND id NOT IN (FROM ${scan_live_keys})
