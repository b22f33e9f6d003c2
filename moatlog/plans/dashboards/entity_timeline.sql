-- uses: session_sides
WITH leaders AS (
    SELECT
        direction, side, entity,
        CAST(row_number() OVER (PARTITION BY direction, side ORDER BY count(*) DESC, entity) AS INT) AS place
    FROM session_sides GROUP BY direction, side, entity QUALIFY place <= 25
)
SELECT
    direction, side, entity, hour_start, place,
    count(*) AS sessions, {total(bytes)} AS bytes, {total(crscore)} AS risk_score
FROM session_sides JOIN leaders USING (direction, side, entity) GROUP BY ALL
