-- Issue records, typed, with whether they are skipped and the reason if they are rejected.
SELECT *,
       regexp_extract(xml, '<custom_field id="5"[^>]*>\s*(?:<value>([^<]*))?', 1) AS order_text,
       regexp_extract(xml, '<custom_field id="9"[^>]*>\s*(?:<value>([^<]*))?', 1) AS points_text,
       TRY_CAST(regexp_extract(xml, '<parent id="(\d{1,18})"', 1) AS BIGINT) AS parent_id,
       regexp_full_match(order_text, '|-\d+') AS skipped,
       CASE WHEN regexp_full_match(order_text, '\d{1,18}') THEN CAST(order_text AS BIGINT) END AS work_order_id,
       CASE WHEN points_text = '' THEN CAST(0 AS DECIMAL(12, 4))
            WHEN regexp_full_match(points_text, '-?\d+(\.\d+)?') THEN TRY_CAST(points_text AS DECIMAL(12, 4))
       END AS story_points,
       CASE WHEN skipped THEN NULL WHEN id IS NULL THEN 'id' WHEN work_order_id IS NULL THEN 'work_order_id'
            WHEN story_points IS NULL THEN 'story_points' END AS reason,
       CASE reason WHEN 'id' THEN id_text WHEN 'work_order_id' THEN order_text ELSE points_text END AS raw_value
FROM ${fetched_records}
WHERE feed = 'issues'
