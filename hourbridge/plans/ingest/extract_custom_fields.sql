WITH last_records AS (
    SELECT DISTINCT ON (run_date, id) run_date, id,
           regexp_extract_all(xml, '(?s)<custom_field id="\d{1,18}".*?</custom_field>') AS fields
    FROM ${fetched_records}
    WHERE counted AND feed = 'issues' AND id IS NOT NULL
    ORDER BY listing_id DESC, page_offset DESC, position DESC),
fields AS (
    SELECT *, [regexp_extract(field, 'name="([^"]*)', 1), regexp_extract(field, '<value>([^<]*)', 1)] AS raw_texts
    FROM (SELECT run_date, id, unnest(fields) AS field, generate_subscripts(fields, 1) AS place FROM last_records))
SELECT run_date, id AS issue_id, CAST(regexp_extract(field, 'id="(\d+)', 1) AS BIGINT) AS field_id,
       arg_min(texts[1], place) AS field_name, arg_min(texts[2], place) AS field_value,
       CAST(count(*) AS INT) AS occurrences
FROM (SELECT *, ${decoded_texts} AS texts FROM fields)
GROUP BY ALL
