-- uses: firewall_lines
WITH labelled AS (
    SELECT
        period, listener, hostname, CASE listener WHEN 'panos' THEN f['device_name'] END AS device_name,
        f[CASE listener WHEN 'panos' THEN 'vsys' ELSE 'vd' END] AS virtual_domain,
        f['type'] AS log_type, f['subtype'] AS subtype, CASE listener WHEN 'fgt' THEN f['policytype'] END AS policytype,
        CASE dataset WHEN 'fgt.traffic' THEN f['logid'] END AS logid, direction
    FROM firewall_lines, (SELECT max(received_at) AS latest FROM firewall_lines), (VALUES ('all'), ('recent')) p(period)
    WHERE period = 'all' OR epoch_us(latest) - epoch_us(event_time) BETWEEN 0 AND 86400000000
), firewalls AS (
    SELECT period, listener, hostname FROM labelled WHERE hostname IS NOT NULL GROUP BY period, listener, hostname
    QUALIFY row_number() OVER (PARTITION BY period, listener ORDER BY count(*) DESC, hostname) <= 3
), of_firewalls AS (
    SELECT * FROM labelled SEMI JOIN firewalls USING (period, listener, hostname)
), selected AS (
    SELECT * FROM of_firewalls WHERE virtual_domain IN ('root', 'dmz', 'vsys1')
), counted AS (
    SELECT *, count(*) AS hits FROM (
        SELECT *, 'streams' AS panel FROM selected
        UNION ALL BY NAME SELECT period, listener, 'firewall' AS panel, hostname FROM labelled
        UNION ALL BY NAME SELECT period, listener, 'vdom' AS panel, virtual_domain FROM of_firewalls
        UNION ALL BY NAME SELECT period, listener, 'subtype' AS panel, subtype FROM selected
        UNION ALL BY NAME SELECT period, listener, 'direction' AS panel, direction FROM selected
    )
    WHERE panel = 'streams' OR coalesce(hostname, virtual_domain, subtype, direction) IS NOT NULL GROUP BY ALL
)
SELECT
    period, listener, panel, hostname, device_name, virtual_domain, log_type, subtype, policytype, logid, direction,
    CAST(CASE WHEN panel <> 'streams' THEN row_number() OVER (
        PARTITION BY period, listener, panel ORDER BY hits DESC, hostname, virtual_domain, subtype, direction
    ) END AS INT) AS place,
    hits
FROM counted QUALIFY place IS NULL OR place <= 25
