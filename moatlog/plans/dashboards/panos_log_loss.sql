-- uses: lines
WITH numbered AS (
    SELECT f['serial'] AS serial, f['type'] AS log_type, CAST({int(f['seqno'])} AS HUGEINT) AS seqno
    FROM lines WHERE listener = 'panos'
), steps AS (
    SELECT *, seqno - lag(seqno) OVER (PARTITION BY serial, log_type ORDER BY seqno) AS step
    FROM numbered WHERE serial IS NOT NULL AND seqno IS NOT NULL
), losses AS (
    SELECT *, CASE WHEN step BETWEEN 2 AND 1000000 THEN CAST(step - 1 AS BIGINT) END AS loss FROM steps
)
SELECT
    serial, log_type, count(*) AS lines, count(*) FILTER (step = 0) AS repeats, count(loss) AS gaps,
    {total(loss)} AS lost, coalesce(max(loss), 0) AS largest_gap, count(*) FILTER (step > 1000000) AS jumps
FROM losses GROUP BY ALL
