SELECT DISTINCT ON (run_date, id) run_date, id, login, firstname, lastname, mail
FROM ${checked_users}
WHERE counted AND reason IS NULL
ORDER BY listing_id DESC, page_offset DESC, position DESC
