WITH listed AS MATERIALIZED (SELECT id FROM ${listed_entry_ids} WHERE run_date = ${newest_run}),
entries AS MATERIALIZED (SELECT * REPLACE (deleted AND id NOT IN (FROM listed) AS deleted) FROM time_entries),
claims AS (SELECT ledger_id, min(id) AS id FROM entries WHERE posted AND ledger_id > 0 GROUP BY ALL),
judged AS MATERIALIZED (
    SELECT l.*, e.id AS entry_id,
           CASE WHEN e.id IS NULL THEN 'kept'
                WHEN e.deleted THEN 'left_over'
                WHEN row_number() OVER (PARTITION BY e.id ORDER BY l.ledger_id != e.ledger_id, l.ledger_id) = 1
                    THEN 'kept'
                ELSE 'double' END AS action
    FROM work_ledger l
    LEFT JOIN claims c ON c.ledger_id = l.ledger_id
    LEFT JOIN entries e ON e.id = coalesce(l.source_entry_id, c.id)),
reopened AS MATERIALIZED (
    SELECT * REPLACE (NOT posted OR EXISTS (FROM judged WHERE entry_id = id) AS posted) FROM entries)
FROM judged
UNION ALL
SELECT *, source_entry_id, 'rebooked' FROM (WITH time_entries AS (FROM reopened) FROM ${post_to_ledger})
