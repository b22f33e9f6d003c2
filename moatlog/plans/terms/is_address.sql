-- Whether the text is a valid IPv4 or IPv6 address. A dotted tail is first turned into two groups.
list_transform(
    [regexp_replace(
        CASE WHEN contains($1, ':') THEN $1 WHEN contains($1, '.') THEN '::' || $1 ELSE '' END,
        ':((25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)\.){3}(25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)$',
        ':0:0'
    )],
    lambda hex_form:
        regexp_full_match(hex_form, '(?i)[0-9a-f]{1,4}(:[0-9a-f]{1,4}){7}')
        OR regexp_full_match(hex_form, '(?i)([0-9a-f]{1,4}(:[0-9a-f]{1,4})*)?::([0-9a-f]{1,4}(:[0-9a-f]{1,4})*)?')
        AND len(regexp_extract_all(hex_form, '[^:]+')) < 8
)[1]
