-- uses: lines
SELECT
    listener, line_id, dataset, event_time, {day(event_time)} AS event_date,
    CASE
        WHEN listener IN ('fgt', 'panos') THEN 'firewall'
        WHEN listener IN ('waf_json', 'waf_cloud', 'waf_kv') THEN 'waf'
        WHEN listener = 'xdr' THEN 'EDR'
        WHEN listener = 'mail' THEN 'antispam'
        ELSE listener
    END AS observer_type,
    hostname, peer AS sender, message, field_count
FROM lines WHERE listener <> 'collector'
