-- The header values and extension pairs of endpoint alerts. Control characters serve as markers.
-- uses: headers
WITH protected AS (
    SELECT listener, line_id, replace(message[5:], '\\', chr(1)) AS record
    FROM headers WHERE listener = 'xdr' AND message LIKE 'CEF:%'
), cut AS (
    SELECT *, string_split(replace(record, '\|', chr(2)), '|') AS parts FROM protected
), pieces AS (
    SELECT listener, line_id, list_concat(
        list_transform(
            ['cefVersion', 'deviceVendor', 'deviceProduct', 'deviceVersion', 'deviceEventClassId', 'name', 'severity'],
            lambda name, i: name || '=' || replace(parts[i], chr(2), '|')
        ),
        list_transform(
            string_split(regexp_replace(' ' || array_to_string(parts[8:], '|'), ' ([A-Za-z0-9]+=)', chr(3) || '\1',
                'g'), chr(3))[2:],
            lambda pair: replace(replace(replace(pair, '\=', '='), '\n', chr(10)), chr(2), '\|')
        )
    ) AS pairs
    FROM cut WHERE len(parts) > 7
)
SELECT listener, line_id, place, split_part(pair, '=', 1) AS name,
    replace(pair[strpos(pair, '=') + 1:], chr(1), '\') AS text
FROM (SELECT listener, line_id, generate_subscripts(pairs, 1) AS place, unnest(pairs) AS pair FROM pieces)
