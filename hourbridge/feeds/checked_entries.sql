-- Time entry records, typed, with the reason if they are rejected.
WITH raw AS (
    SELECT *,
           regexp_extract(xml, '<issue id="([^"]*)', 1) AS issue_text,
           regexp_extract(xml, '<user id="([^"]*)', 1) AS user_text,
           regexp_extract(xml, '<activity id="([^"]*)', 1) AS activity_text,
           regexp_extract(xml, '<hours>([^<]*)', 1) AS hours_text,
           regexp_extract(xml, '<spent_on>([^<]*)', 1) AS spent_text,
           regexp_extract(xml, '<created_on>([^<]*)', 1) AS created_text,
           regexp_extract(xml, '<updated_on>([^<]*)', 1) AS updated_text,
           [regexp_extract(xml, '<user [^>]*name="([^"]*)', 1), regexp_extract(xml, '<activity [^>]*name="([^"]*)', 1),
            regexp_extract(xml, '<comments>([^<]*)', 1)] AS raw_texts
    FROM ${fetched_records}
    WHERE feed = 'time_entries'),
typed AS (
    SELECT *, ${decoded_texts} AS texts,
           CASE WHEN regexp_full_match(issue_text, '\d{0,18}') THEN CAST('0' || issue_text AS BIGINT) END AS issue_id,
           CASE WHEN regexp_full_match(user_text, '\d{0,18}') THEN CAST('0' || user_text AS BIGINT) END AS user_id,
           CASE WHEN regexp_full_match(activity_text, '\d{0,18}')
                THEN CAST('0' || activity_text AS BIGINT) END AS activity_id,
           CASE WHEN regexp_full_match(hours_text, '-?\d+(\.\d+)?')
                THEN TRY_CAST(hours_text AS DECIMAL(12, 4)) END AS hours,
           CASE WHEN regexp_full_match(spent_text, '\d{4}-\d\d-\d\d') THEN TRY_CAST(spent_text AS DATE) END AS spent_on,
           CASE WHEN regexp_full_match(created_text, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(Z|[+-]\d\d:\d\d)')
                THEN TRY_CAST(created_text AS TIMESTAMPTZ) END AS created_on,
           CASE WHEN regexp_full_match(updated_text, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(Z|[+-]\d\d:\d\d)')
                THEN TRY_CAST(updated_text AS TIMESTAMPTZ) END AS updated_on
    FROM raw),
judged AS (
    SELECT *,
           CASE WHEN id IS NULL THEN ['id', id_text]
                WHEN issue_id IS NULL THEN ['issue_id', issue_text]
                WHEN user_id IS NULL THEN ['user_id', user_text]
                WHEN activity_id IS NULL THEN ['activity_id', activity_text]
                WHEN hours IS NULL THEN ['hours', hours_text]
                WHEN spent_on IS NULL THEN ['spent_on', spent_text]
                WHEN created_on IS NULL THEN ['created_on', created_text]
                WHEN updated_on IS NULL THEN ['updated_on', updated_text] END AS fault
    FROM typed)
SELECT *, texts[1] AS user_name, texts[2] AS activity_name, texts[3] AS comments, fault[1] AS reason,
       fault[2] AS raw_value
FROM judged
