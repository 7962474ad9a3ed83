SELECT id, first(id) OVER same_work AS original_id, count(*) OVER same_work AS copies, hours,
       posted AND first(posted) OVER same_work AS booked_twice
FROM time_entries
WHERE NOT deleted
WINDOW same_work AS (
    PARTITION BY user_id, issue_id, activity_id, spent_on, hours,
                 trim(regexp_replace(lower(coalesce(comments, '')), '[ \t\r\n]+', ' ', 'g'), ' ')
    ORDER BY created_on, id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
QUALIFY id <> original_id
