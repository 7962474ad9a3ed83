WITH fields(feed, field, pattern) AS (
    VALUES ('users', 'mail', '<mail>([^<]*)'),
           ('users', 'created_on', '<created_on>([^<]*)'),
           ('issues', 'subject', '<subject>([^<]*)'),
           ('issues', 'status.name', '<status [^>]*?name="([^"]*)'),
           ('issues', 'parent.id', '<parent id="([^"]*)'),
           ('issues', 'cf_5', '<custom_field id="5"[^>]*>\s*(?:<value>([^<]*))?'),
           ('issues', 'cf_15', '<custom_field id="15"[^>]*>\s*(?:<value>([^<]*))?'),
           ('time_entries', 'billable', '<billable>([^<]*)'),
           ('time_entries', 'hours', '<hours>([^<]*)'),
           ('time_entries', 'comments', '<comments>([^<]*)'),
           ('time_entries', 'user.name', '<user [^>]*?name="([^"]*)'))
SELECT run_date, feed, fetch_id, position, id AS record_id, field, ${decoded_texts}[1] AS value
FROM (SELECT *, [regexp_extract(xml, pattern, 1)] AS raw_texts FROM ${fetched_records} JOIN fields USING (feed))
WHERE counted
