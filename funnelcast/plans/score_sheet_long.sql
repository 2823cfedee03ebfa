-- The score export as (src, dst, score) rows; dash and empty cells give no row.
WITH cells AS (
    SELECT s.sheet_id, TRY_CAST(regexp_replace(s.src, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS INTEGER) AS src, k.dst,
        regexp_replace(regexp_replace(regexp_replace(CASE k.dst WHEN 0 THEN s.d0 WHEN 1 THEN s.d1 WHEN 2 THEN s.d2 WHEN 3 THEN s.d3 WHEN 4 THEN s.d4 WHEN 5 THEN s.d5 WHEN 6 THEN s.d6 WHEN 7 THEN s.d7 WHEN 8 THEN s.d8 WHEN 9 THEN s.d9 END, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '^"|"$', '', 'g'), '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS cell
    FROM score_sheet s CROSS JOIN (VALUES (0), (1), (2), (3), (4), (5), (6), (7), (8), (9)) AS k(dst)
)
SELECT sheet_id, src, CAST(dst AS INTEGER) AS dst, CAST(cell AS DOUBLE) AS score
FROM cells
WHERE regexp_full_match(cell, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
