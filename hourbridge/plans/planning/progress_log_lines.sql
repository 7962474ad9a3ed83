-- Each line of each log with the line breaks after it; changed_on is null unless the line is a note.
WITH lines AS (
    SELECT work_order_id, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS line_no
    FROM (SELECT work_order_id, regexp_extract_all(progress_log, '[\r\n]+|[^\r\n]+[\r\n]*') AS pieces FROM work_orders))
SELECT *, CAST(try_strptime(note.day, '%d.%m.%Y') AS DATE) AS changed_on
FROM (
    SELECT *, regexp_extract(
        piece,
        '^(\d\d\.\d\d\.\d{4}) Обновление планируемых часов\. Было - (-?\d{1,8}(?:\.\d{1,4})?)'
            || ' Стало (\*|-?\d{1,8}(?:\.\d{1,4})?)([\r\n]*)$',
        ['day', 'was', 'now', 'ending']) AS note
    FROM lines)
