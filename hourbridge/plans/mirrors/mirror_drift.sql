SELECT feed, id, change
FROM ${classify_changes}
WHERE change <> 'unchanged'
  AND NOT (change = 'absent' AND feed = 'time_entries' AND id IN (SELECT id FROM time_entries WHERE deleted))
