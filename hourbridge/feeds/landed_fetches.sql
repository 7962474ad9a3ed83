-- Each fetch once, with what is wrong with it.
-- SQL has no XML parser, so well-formed is approximated as "every opened tag is closed".
SELECT *,
       CASE WHEN coalesce(body, '') = '' THEN 'no_body'
            WHEN NOT regexp_matches(body, '(</\w+|/)>\s*$')
              OR len(regexp_extract_all(body, '<\w')) <> len(regexp_extract_all(body, '</\w|/>')) THEN 'malformed'
            WHEN total_count IS NULL THEN 'no_count' END AS problem
FROM (
    SELECT DISTINCT ON (fetch_id) *,
           TRY_CAST(regexp_extract(body, '^(?:<\?[^>]*>)?\s*<[^>]* total_count="(\d{1,18})"', 1) AS BIGINT)
               AS total_count
    FROM feed_pages)
