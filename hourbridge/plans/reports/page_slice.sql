SELECT earlier // 100 * 100 AS page_offset, CAST(earlier % 100 AS INT) AS position, id, total_count
FROM (SELECT id, row_number() OVER (ORDER BY id) - 1 AS earlier, count(*) OVER () AS total_count
      FROM time_entries WHERE NOT deleted)
