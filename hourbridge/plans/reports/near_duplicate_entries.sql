WITH worded AS (
    SELECT id, user_id, spent_on, list_distinct(regexp_extract_all(lower(comments), '[\pL\p{Nd}]+')) AS words
    FROM time_entries
    WHERE NOT deleted AND len(words) >= 3)
SELECT a.id AS first_id, b.id AS second_id,
       len(list_intersect(a.words, b.words)) / len(list_distinct(a.words || b.words)) AS similarity,
       CAST(abs(a.spent_on - b.spent_on) AS INT) AS days_apart
FROM worded a
JOIN worded b ON a.user_id = b.user_id AND a.id < b.id AND b.spent_on BETWEEN a.spent_on - 3 AND a.spent_on + 3
WHERE similarity >= 0.75
