-- DuckDB measures edits in bytes, so each pair's characters are first renamed to single-byte ones.
WITH staff AS (
    SELECT employee_id, lower(rtrim(email, ' ')) AS known FROM employees WHERE NOT dismissed AND known <> ''),
unmatched AS (
    SELECT * FROM (SELECT id, lower(rtrim(mail, ' ')) AS typed FROM tracker_users WHERE employee_id = 0)
    WHERE typed <> '' AND typed NOT IN (SELECT known FROM staff)),
pairs AS (
    SELECT *, array_to_string(list_sort(list_distinct(string_split(typed || known, ''))), '') AS letters,
           (SELECT string_agg(chr(CAST(code AS INT)), '' ORDER BY code) FROM range(1, 128) AS codes(code)) AS bytes
    FROM unmatched JOIN staff ON abs(length(typed) - length(known)) <= 2),
measured AS (
    SELECT id, employee_id, levenshtein(translate(typed, letters, bytes), translate(known, letters, bytes)) AS edits
    FROM pairs)
SELECT id, first(employee_id ORDER BY edits, employee_id DESC) AS employee_id, CAST(min(edits) AS INT) AS distance,
       count(*) AS candidates
FROM measured
WHERE edits <= 2
GROUP BY id
