WITH ancestors AS MATERIALIZED (FROM ${issue_ancestors}),
trees AS (
    SELECT a.ancestor_id AS issue_id, count(*) AS tree_issues,
           CAST(coalesce(sum(i.story_points), 0) AS DECIMAL(22, 4)) AS tree_points,
           CAST(coalesce(sum(e.hours), 0) AS DECIMAL(22, 4)) AS tree_hours
    FROM ancestors a
    LEFT JOIN issues i ON i.id = a.issue_id
    LEFT JOIN (SELECT issue_id, sum(hours) AS hours FROM time_entries WHERE NOT deleted GROUP BY 1) e
         ON e.issue_id = a.issue_id
    GROUP BY a.ancestor_id)
SELECT t.issue_id, r.ancestor_id AS root_id, r.distance AS depth, tree_issues, tree_points, tree_hours
FROM trees t LEFT JOIN ancestors r ON r.issue_id = t.issue_id AND r.is_root
