-- uses: sessions
WITH entities AS (
    UNPIVOT (
        SELECT
            direction, bytes, crscore, srcip, dstip, transip, tranip, user_name, dstuser,
            CAST(srcreputation AS VARCHAR) AS srcreputation, CAST(dstreputation AS VARCHAR) AS dstreputation
        FROM sessions WHERE direction IS NOT NULL
    ) ON COLUMNS(* EXCLUDE (direction, bytes, crscore)) INTO NAME dimension VALUE entity
), totals AS (
    UNPIVOT (
        SELECT direction, dimension, entity, count(*) AS sessions, {total(bytes)} AS bytes,
            {total(crscore)} AS risk_score
        FROM entities GROUP BY ALL
    ) ON sessions, bytes, risk_score INTO NAME metric VALUE total
)
SELECT
    direction, dimension, metric,
    CAST(row_number() OVER (PARTITION BY direction, dimension, metric ORDER BY total DESC, entity) AS INT) AS place,
    entity, total
FROM totals QUALIFY place <= 25
