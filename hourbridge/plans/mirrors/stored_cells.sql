-- Every feed column of the three mirrors in long form, as text.
SELECT 'users' AS feed, id, unnest(['login', 'firstname', 'lastname', 'mail']) AS column_name,
       unnest([login, firstname, lastname, mail]) AS text
FROM tracker_users
UNION ALL
SELECT 'issues', id, unnest(['work_order_id', 'story_points']), unnest([work_order_id::TEXT, story_points::TEXT])
FROM issues
UNION ALL
SELECT 'time_entries', id,
       unnest(['issue_id', 'user_id', 'user_name', 'activity_id', 'activity_name', 'hours', 'comments',
               'spent_on', 'created_on', 'updated_on']),
       unnest([issue_id::TEXT, user_id::TEXT, user_name, activity_id::TEXT, activity_name, hours::TEXT, comments,
               spent_on::TEXT, strftime(make_timestamp(epoch_us(created_on)), '%Y-%m-%dT%H:%M:%SZ'),
               strftime(make_timestamp(epoch_us(updated_on)), '%Y-%m-%dT%H:%M:%SZ')])
FROM time_entries
