-- uses: user_agents, lines
SELECT
    browser, browser_version, os_name, os_version, device_type, count(DISTINCT user_agent) AS user_agents,
    count(*) AS lines, min(event_time) AS first_seen, max(event_time) AS last_seen
FROM user_agents JOIN lines USING (listener, line_id) GROUP BY ALL
