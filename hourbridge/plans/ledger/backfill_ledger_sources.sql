SELECT l.ledger_id, coalesce(l.source_entry_id, CASE WHEN count(e.id) = 1 THEN min(e.id) END) AS source_entry_id,
       CASE WHEN l.source_entry_id IS NOT NULL THEN 'stored'
            WHEN count(e.id) = 1 THEN 'backfilled'
            WHEN count(e.id) > 1 THEN 'ambiguous'
            WHEN ends_with(l.notes, ' Импортировано из трекера. ') THEN 'unclaimed_import'
            ELSE 'manual' END AS origin
FROM work_ledger l LEFT JOIN time_entries e ON e.ledger_id = l.ledger_id AND e.ledger_id > 0
GROUP BY l.ledger_id, l.source_entry_id, l.notes
