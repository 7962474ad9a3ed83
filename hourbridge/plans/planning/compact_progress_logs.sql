WITH judged AS (
    SELECT *, (changed_on IS NOT NULL AND lead(changed_on) OVER down IS NOT NULL AND note.ending = chr(10) || chr(13)
               AND note.was = lead(note.was) OVER down AND note.now = lead(note.now) OVER down) IS TRUE AS redundant
    FROM ${progress_log_lines}
    WINDOW down AS (PARTITION BY work_order_id ORDER BY line_no))
SELECT work_order_id,
       CASE WHEN w.progress_log IS NOT NULL
            THEN coalesce(string_agg(piece, '' ORDER BY line_no) FILTER (NOT redundant), '') END AS progress_log,
       CAST(count(*) FILTER (redundant) AS INT) AS notes_removed
FROM work_orders w LEFT JOIN judged USING (work_order_id)
GROUP BY work_order_id, w.progress_log
