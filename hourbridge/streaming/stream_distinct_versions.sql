SELECT DISTINCT id, updated_on, issue_id, spent_on, hours FROM ${checked_entries} WHERE reason IS NULL
