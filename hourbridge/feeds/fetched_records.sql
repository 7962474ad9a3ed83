-- The records of every readable fetch as XML text, with their id.
WITH listed AS (
    SELECT run_date, feed, listing_id, page_offset, fetch_id, counted,
           regexp_extract_all(body, '(?s)<(?:user|issue|time_entry)>.*?</(?:user|issue|time_entry)>') AS records
    FROM ${readable_fetches}),
single AS (
    SELECT * EXCLUDE (records), unnest(records) AS xml, CAST(generate_subscripts(records, 1) - 1 AS INT) AS position
    FROM listed)
SELECT *, regexp_extract(xml, '<id>([^<]*)', 1) AS id_text,
       CASE WHEN id_text = '' THEN 0 WHEN regexp_full_match(id_text, '\d{1,18}') THEN CAST(id_text AS BIGINT) END AS id
FROM single
