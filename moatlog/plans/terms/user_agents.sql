-- Every logged user agent with the first rule of each kind that it matches.
-- uses: line_fields
WITH agents AS (
    SELECT listener, line_id, field_value AS user_agent FROM line_fields
    WHERE field_name = CASE
        WHEN listener = 'fgt' THEN 'agent'
        WHEN listener = 'panos' THEN 'user_agent'
        WHEN listener IN ('waf_json', 'waf_cloud', 'waf_kv') THEN 'http_agent'
    END
), winners AS (
    SELECT user_agent, kind, label, nullif(regexp_extract(user_agent, regex, 1), '') AS version
    FROM (SELECT DISTINCT user_agent FROM agents) JOIN agent_rules ON regexp_matches(user_agent, regex)
    QUALIFY row_number() OVER (PARTITION BY user_agent, kind ORDER BY priority) = 1
)
SELECT
    listener, line_id, a.user_agent, b.label AS browser, b.version AS browser_version,
    o.label AS os_name, o.version AS os_version, d.label AS device_type
FROM agents a
LEFT JOIN winners b ON b.user_agent = a.user_agent AND b.kind = 'browser'
LEFT JOIN winners o ON o.user_agent = a.user_agent AND o.kind = 'os'
LEFT JOIN winners d ON d.user_agent = a.user_agent AND d.kind = 'device'
