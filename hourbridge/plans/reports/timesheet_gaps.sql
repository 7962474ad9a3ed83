SELECT *, len(list_filter(generate_series(gap_start, gap_end, INTERVAL 1 DAY), lambda day: isodow(day) <= 5))::INT
              AS working_days
FROM (
    SELECT user_id, spent_on + 1 AS gap_start,
           lead(spent_on) OVER (PARTITION BY user_id ORDER BY spent_on) - 1 AS gap_end
    FROM time_entries WHERE NOT deleted AND hours > 0 GROUP BY user_id, spent_on)
WHERE working_days >= 5
