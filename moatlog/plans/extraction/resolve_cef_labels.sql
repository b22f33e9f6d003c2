-- uses: lines
WITH slots AS (
    SELECT line_id, f, unnest(['cs1', 'cs2', 'cs3', 'cs4', 'cs5', 'cs6', 'fs1', 'fs2']) AS slot FROM lines
    WHERE listener = 'xdr'
), named AS (
    SELECT line_id, slot, f[slot] AS field_value, coalesce(nullif(array_to_string(list_transform(
        regexp_extract_all(regexp_replace(f[slot || 'Label'], '([a-z])([A-Z])', '\1 \2', 'g'), '[^ _-]+'),
        lambda word: upper(word[1]) || lower(word[2:])
    ), ''), ''), slot || 'Label') AS field_name
    FROM slots WHERE f[slot] IS NOT NULL
)
SELECT line_id, field_name, max(slot) AS slot, arg_max(field_value, slot) AS field_value FROM named GROUP BY ALL
