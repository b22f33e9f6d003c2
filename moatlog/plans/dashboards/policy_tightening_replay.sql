-- uses: sessions
WITH taken AS (
    SELECT *, ts < TIMESTAMPTZ '2024-02-01 00:00:00+00' AS history FROM sessions WHERE NOT denied AND policyid IS NOT NULL
), judged AS (
    SELECT *,
        NOT bool_or(history) OVER (PARTITION BY devname, vd, policytype, policyid, srcip) AS new_source,
        NOT bool_or(history) OVER (PARTITION BY devname, vd, policytype, policyid, dstip) AS new_destination,
        NOT bool_or(history) OVER (PARTITION BY devname, vd, policytype, policyid, proto, dstport) AS new_service
    FROM taken
)
SELECT
    devname, vd, policytype, policyid,
    count(*) FILTER (history) AS history_sessions,
    count(*) FILTER (NOT history) AS trial_sessions,
    count(DISTINCT [srcip]) FILTER (history) AS sources,
    count(DISTINCT [dstip]) FILTER (history) AS destinations,
    count(DISTINCT [proto, dstport]) FILTER (history) AS services,
    count(*) FILTER (new_source) AS new_source_sessions,
    count(*) FILTER (new_destination) AS new_destination_sessions,
    count(*) FILTER (new_service) AS new_service_sessions,
    count(*) FILTER (new_source OR new_destination OR new_service) AS blocked_sessions,
    max(ts) AS last_hit
FROM judged GROUP BY ALL
