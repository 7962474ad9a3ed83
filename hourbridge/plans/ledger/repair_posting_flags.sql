WITH judged AS (
    SELECT e.id, e.posted, e.ledger_id, count(l.ledger_id) AS ledger_rows, min(l.ledger_id) AS booked_as,
           NOT e.posted AND NOT (e.deleted AND e.retracted) AS is_open
    FROM time_entries e LEFT JOIN work_ledger l ON l.source_entry_id = e.id
    GROUP BY ALL)
SELECT id, posted OR (is_open AND ledger_rows = 1) AS posted,
       CASE WHEN is_open AND ledger_rows = 1 THEN booked_as ELSE ledger_id END AS ledger_id, ledger_rows,
       CASE WHEN NOT is_open OR ledger_rows = 0 THEN 'unchanged' WHEN ledger_rows = 1 THEN 'repaired'
            ELSE 'ambiguous' END AS outcome
FROM judged
