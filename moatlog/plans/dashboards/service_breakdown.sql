-- uses: services
SELECT
    direction, service, transport_port, app,
    count(*) AS sessions, {total(bytes)} AS bytes, {total(crscore)} AS risk_score, count(DISTINCT srcip) AS sources
FROM services GROUP BY ALL
