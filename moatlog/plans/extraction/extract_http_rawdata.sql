-- uses: lines
WITH threats AS (
    SELECT line_id, f, string_split(f['rawdata'], '|') AS pieces FROM lines WHERE listener = 'fgt' AND f['type'] = 'utm'
), pairs AS (
    SELECT
        line_id, replace(trim(split_part(piece, '=', 1), ' '), '-', '_') AS name,
        nullif(arg_max(trim(piece[strpos(piece, '=') + 1:], ' '), place), '') AS text
    FROM (SELECT line_id, generate_subscripts(pieces, 1) AS place, unnest(pieces) AS piece FROM threats)
    WHERE contains(piece, '=') GROUP BY ALL
)
SELECT
    line_id, coalesce(f['httpmethod'], raw['Method']) AS method, coalesce(raw['User_Agent'], f['agent']) AS user_agent,
    raw['Referer'] AS referrer, raw['Request_Content_Type'] AS request_mime_type,
    raw['Response_Content_Type'] AS response_mime_type
FROM threats LEFT JOIN (SELECT line_id, map_from_entries(list((name, text))) AS raw FROM pairs GROUP BY ALL)
    USING (line_id)
