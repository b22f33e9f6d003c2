-- Unlike the plan, DuckDB takes the first of a name that is repeated inside a nested object.
-- uses: lines
WITH objects AS (
    SELECT *, TRY_CAST(f['client'] AS JSON) AS client, TRY_CAST(f['metadata'] AS JSON) AS metadata
    FROM lines WHERE listener IN ('waf_json', 'collector')
), members AS (
    SELECT
        listener, line_id, event_time, {int(f['http_retcode'])} AS status_code,
        CASE json_type(client, '$.src') WHEN 'VARCHAR' THEN nullif(client ->> '$.src', '') END AS client_source,
        CASE json_type(client, '$.tags') WHEN 'ARRAY' THEN
            [(tag ->> '$') FOR tag IN json_extract(client, '$.tags[*]') IF json_type(tag) = 'VARCHAR']
        END AS client_tags,
        CASE json_type(metadata, '$.level') WHEN 'VARCHAR' THEN nullif(metadata ->> '$.level', '') END AS level,
        {int(json_extract_string(metadata, '$.retries'))} AS retries
    FROM objects
), tested AS (
    SELECT unnest(['retried', 'error_level', 'tagged_client', 'failed_client']) AS hunt, *, unnest([
        retries >= 3, level = 'ERROR', list_contains(client_tags, 'b'), client_source IS NOT NULL AND status_code >= 400
    ]) AS found
    FROM members
)
SELECT * EXCLUDE (found) FROM tested WHERE found
