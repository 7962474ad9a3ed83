WITH centred AS (
    SELECT id, activity_id, hours, quantile_disc(hours, 0.5) OVER (PARTITION BY activity_id) AS median_hours
    FROM time_entries WHERE NOT deleted),
scaled AS (
    SELECT *, CAST(greatest(quantile_disc(abs(hours - median_hours), 0.5) OVER (PARTITION BY activity_id), 0.25)
                   AS DECIMAL(13, 4)) AS spread
    FROM centred)
SELECT *, CASE WHEN hours > median_hours + 10 * spread THEN 'too_high' ELSE 'not_positive' END AS reason
FROM scaled
WHERE hours > median_hours + 10 * spread OR hours <= 0
