WITH pairs AS MATERIALIZED (FROM ${near_duplicate_entries}),
offers AS (
    SELECT first_id AS id, second_id AS other_id, similarity FROM pairs
    UNION ALL SELECT second_id, first_id, similarity FROM pairs
    UNION ALL SELECT id, id, NULL FROM time_entries WHERE NOT deleted)
SELECT o.id, other_id AS earliest_id, similarity
FROM offers o JOIN time_entries e ON e.id = other_id
QUALIFY row_number() OVER (PARTITION BY o.id ORDER BY e.created_on, other_id) = 1
