WITH records AS (
    SELECT run_date, feed, fetch_id, position, count(*) OVER (PARTITION BY run_date, feed) AS feed_size,
           min(run_date) OVER (PARTITION BY feed) AS feed_since,
           regexp_extract_all(
               regexp_replace(regexp_replace(xml, '^<\w+>', ''), '(?s)<custom_field .*</custom_field>', 'nested'),
               '<\w[^>]*/>|<\w[^>]*>[^<]*') AS children
    FROM ${fetched_records} WHERE counted),
first_children AS (
    SELECT DISTINCT ON (fetch_id, position, tag) *, regexp_extract(child, '<(\w+)', 1) AS tag
    FROM (SELECT * EXCLUDE (children), unnest(children) AS child, generate_subscripts(children, 1) AS place
          FROM records)
    ORDER BY place),
fields AS (
    SELECT run_date, feed, feed_size, feed_since, tag AS field, regexp_full_match(child, '<\w+\s*/?>') AS is_blank
    FROM first_children
    UNION ALL
    SELECT run_date, feed, feed_size, feed_since, tag || '.' || split_part(pair, '=', 1), pair LIKE '%=""'
    FROM (SELECT *, unnest(regexp_extract_all(split_part(child, '>', 1), '\w+="[^"]*"')) AS pair FROM first_children))
SELECT run_date, feed, field, count(*) AS present, feed_size - count(*) AS absent, count(*) FILTER (is_blank) AS blank,
       run_date > feed_since AND run_date = min(run_date) OVER (PARTITION BY feed, field) AS is_new
FROM fields
GROUP BY run_date, feed, field, feed_size, feed_since
