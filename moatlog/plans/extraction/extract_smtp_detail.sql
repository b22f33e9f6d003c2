-- uses: lines, line_fields
WITH smtp AS (
    SELECT line_id, string_split(f['msg'], ', ') AS parts FROM lines WHERE listener = 'mail' AND f['subtype'] = 'smtp'
), parts AS (
    -- A part continues the piece before it if the next bracket from there on is a closing one.
    SELECT line_id, place, parts[place] AS part,
        regexp_matches(array_to_string(parts[place:], ''), '^[^(\[]*[)\]]') AS continues
    FROM (SELECT *, generate_subscripts(parts, 1) AS place FROM smtp)
), pieces AS (
    SELECT line_id, number, string_agg(part, ', ' ORDER BY place) AS piece
    FROM (SELECT *, count(*) FILTER (NOT continues) OVER (PARTITION BY line_id ORDER BY place) AS number FROM parts)
    GROUP BY ALL
), pairs AS (
    SELECT
        line_id, number, split_part(piece, '=', 1) AS field_name, piece[strpos(piece, '=') + 1:] AS raw,
        CASE WHEN raw[1] || raw[-1] IN ('()', '[]', '<>') THEN raw[2:-2] ELSE raw END AS text
    FROM pieces WHERE strpos(piece, '=') > 1
)
SELECT line_id, field_name, coalesce(detail, field_value) AS field_value, detail IS NOT NULL AS from_detail
FROM (SELECT * FROM line_fields WHERE listener = 'mail' AND line_id IN (SELECT line_id FROM smtp))
FULL JOIN (SELECT line_id, field_name, arg_max(text, number) AS detail FROM pairs WHERE text <> '' GROUP BY ALL)
    USING (line_id, field_name)
