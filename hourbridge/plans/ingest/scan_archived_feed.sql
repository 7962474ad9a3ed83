WITH detailed AS (
    SELECT *, [regexp_extract(xml, '<subject>([^<]*)', 1), regexp_extract(xml, '<status [^>]*?name="([^"]*)', 1),
               regexp_extract(xml, '<parent id="([^"]*)', 1)] AS raw_texts
    FROM ${checked_issues}
    WHERE counted AND reason IS NULL AND NOT skipped)
SELECT DISTINCT ON (run_date, id) run_date, id, work_order_id, story_points,
       texts[1] AS subject, texts[2] AS status, texts[3] AS parent
FROM (SELECT *, ${decoded_texts} AS texts FROM detailed)
ORDER BY listing_id DESC, page_offset DESC, position DESC
