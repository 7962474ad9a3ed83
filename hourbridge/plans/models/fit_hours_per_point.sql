WITH points AS (
    SELECT ln(CAST(i.story_points AS DOUBLE)) AS x, ln(CAST(sum(e.hours) AS DOUBLE)) AS y
    FROM issues i JOIN time_entries e ON e.issue_id = i.id
    WHERE i.story_points > 0 AND NOT e.deleted
    GROUP BY i.id, i.story_points
    HAVING sum(e.hours) > 0),
fitted AS (
    SELECT *, CASE WHEN min(x) OVER () < max(x) OVER () THEN regr_slope(y, x) OVER () END AS slope,
           avg(y) OVER () - slope * avg(x) OVER () AS intercept
    FROM points)
SELECT count(*) AS issues, round(exp(min(intercept)), 11) AS hours_at_one_point, round(min(slope), 11) AS exponent,
       round(sqrt(avg(pow(y - intercept - slope * x, 2))), 11) AS rms_log_error
FROM fitted
