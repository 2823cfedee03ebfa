-- Moves between different stages with their share of all moves and trimmed stage labels.
WITH counted AS (
    SELECT DISTINCT * FROM segment_snapshots WHERE segment IS NOT NULL
),
moves AS (
    SELECT a.account_id, a.member_id, a.period, b.period AS next_period, a.segment AS src, b.segment AS dst
    FROM counted a JOIN counted b
      ON a.account_id = b.account_id AND a.member_id = b.member_id AND b.period = a.period + 7
),
counts AS (SELECT src, dst, CAST(count(*) AS BIGINT) AS transitions FROM moves GROUP BY src, dst),
labels AS (
    SELECT regexp_replace(code, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS code, min(regexp_replace(label, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') COLLATE C) AS label
    FROM display_labels WHERE regexp_replace(kind, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') = 'segment' GROUP BY regexp_replace(code, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g')
),
edges AS (SELECT src, dst, 100.0 * transitions / sum(transitions) OVER () AS value FROM counts)
SELECT e.src, e.dst, e.value, ls.label AS src_label, ld.label AS dst_label
FROM edges e
LEFT JOIN labels ls ON ls.code = CAST(e.src AS VARCHAR)
LEFT JOIN labels ld ON ld.code = CAST(e.dst AS VARCHAR)
WHERE e.src <> e.dst
