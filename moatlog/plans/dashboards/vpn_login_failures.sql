-- uses: lines
WITH logins AS (
    SELECT
        f['remip'] AS remip, {day(event_time)} AS event_date, event_time, f['user'] AS name,
        f['action'] = 'ssl-login-fail' AS failed, f['action'] = 'tunnel-up' AS succeeded
    FROM lines WHERE dataset = 'fgt.event' AND f['subtype'] = 'vpn' AND f['remip'] IS NOT NULL
), marked AS (
    SELECT *, min(event_time) FILTER (failed) OVER (PARTITION BY remip, event_date) AS began FROM logins
)
SELECT
    remip, event_date, count(*) FILTER (failed) AS failures, count(DISTINCT lower(name)) FILTER (failed) AS users_tried,
    min(began) AS first_failure, max(event_time) FILTER (failed) AS last_failure,
    count(*) FILTER (succeeded AND event_time > began) AS later_successes
FROM marked WHERE began IS NOT NULL GROUP BY ALL
