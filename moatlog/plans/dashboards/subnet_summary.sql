-- uses: session_sides
SELECT
    direction, side, regexp_replace(entity, '\d+$', '0/24') AS network, count(DISTINCT entity) AS hosts,
    count(*) AS sessions, {total(bytes)} AS bytes, {total(crscore)} AS risk_score
FROM session_sides WHERE bits LIKE '4:%' GROUP BY ALL
