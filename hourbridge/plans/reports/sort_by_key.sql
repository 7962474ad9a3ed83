SELECT row_number() OVER (ORDER BY id) AS row_no, * EXCLUDE (deleted, posted, ledger_id, retracted) FROM time_entries
