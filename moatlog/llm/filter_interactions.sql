-- Every order is played through for every pattern of failures.
WITH texts AS (
    SELECT
        doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS (
    SELECT doc_id, part, concat(
        CASE WHEN len(words) < 200 THEN 'A' END,
        CASE WHEN 100 * len(list_distinct(words)) < 50 * len(words) THEN 'B' END,
        CASE WHEN 100 * len(regexp_extract_all(body, '[A-Z]')) > 3 * length(body) THEN 'C' END,
        CASE WHEN regexp_matches(body, '[#$%&*|]') THEN 'D' END,
        CASE WHEN doc_id > min(doc_id) OVER (PARTITION BY body) THEN 'E' END
    ) AS failed
    FROM texts
), patterns AS (
    SELECT part, failed, count(*) AS docs, count(*) FILTER (quality = 1) AS good, count(*) FILTER (toxic = 1) AS toxic
    FROM judged LEFT JOIN labels USING (doc_id) GROUP BY ALL
), letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter
), orders AS (
    SELECT [a.letter, b.letter, c.letter, d.letter, e.letter] AS sequence
    FROM letters a, letters b, letters c, letters d, letters e WHERE len(list_distinct(sequence)) = 5
), played AS (
    SELECT *, sequence[step] AS letter,
        coalesce(list_position([contains(failed, f) FOR f IN sequence], true), 6) AS gone_at
    FROM patterns, orders, range(1, 6) steps(step)
), counted AS (
    SELECT
        part, array_to_string(sequence, '') AS filter_order, CAST(step AS INT) AS step,
        CAST(sum(if(gone_at > step, docs, 0)) AS BIGINT) AS kept,
        CAST(sum(if(gone_at = step, docs, 0)) AS BIGINT) AS removed,
        CAST(sum(if(gone_at < step AND contains(failed, letter), docs, 0)) AS BIGINT) AS redundant,
        CAST(sum(if(failed = letter, docs, 0)) AS BIGINT) AS unique_fails,
        CAST(sum(if(gone_at = step, good, 0)) AS BIGINT) AS good_lost,
        CAST(sum(if(gone_at = step, toxic, 0)) AS BIGINT) AS toxic_lost,
        letter
    FROM played GROUP BY part, sequence, played.step, letter
)
SELECT * EXCLUDE (letter), CAST(sum(removed) OVER (PARTITION BY part, letter) AS BIGINT) AS shapley, letter AS "filter"
FROM counted
