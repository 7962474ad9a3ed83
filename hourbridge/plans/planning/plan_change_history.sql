SELECT work_order_id, CAST(row_number() OVER oldest_first AS INT) AS note_no, changed_on, old_hours, new_hours,
       coalesce(lag(new_hours) OVER oldest_first <> old_hours, false) AS chain_broken
FROM (
    SELECT *, TRY_CAST(note.was AS DECIMAL(12, 4)) AS old_hours, TRY_CAST(note.now AS DECIMAL(12, 4)) AS new_hours
    FROM ${progress_log_lines}
    WHERE changed_on IS NOT NULL)
WINDOW oldest_first AS (PARTITION BY work_order_id ORDER BY line_no DESC)
