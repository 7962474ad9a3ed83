-- Account records, typed, with the reason if they are rejected.
SELECT * EXCLUDE (texts), texts[1] AS login, texts[2] AS firstname, texts[3] AS lastname, texts[4] AS mail,
       CASE WHEN id IS NULL THEN 'id' END AS reason, id_text AS raw_value
FROM (
    SELECT *, ${decoded_texts} AS texts
    FROM (
        SELECT *, [regexp_extract(xml, '<login>([^<]*)', 1), regexp_extract(xml, '<firstname>([^<]*)', 1),
                   regexp_extract(xml, '<lastname>([^<]*)', 1), regexp_extract(xml, '<mail>([^<]*)', 1)] AS raw_texts
        FROM ${fetched_records}
        WHERE feed = 'users'))
