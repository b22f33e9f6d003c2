-- uses: line_fields
WITH urls AS (
    SELECT line_id, regexp_extract(
        field_value,
        '(?s)^([A-Za-z][A-Za-z0-9+.-]*)://([^/?#]*)([^?#]*)\??([^#]*)#?(.*)',
        ['scheme', 'authority', 'path', 'query', 'fragment']
    ) AS u
    FROM line_fields WHERE listener = 'fgt' AND field_name = 'url'
), servers AS (
    SELECT *, string_split(u.authority, '@')[-1] AS server FROM urls
)
SELECT
    line_id, coalesce(u.scheme <> '', false) AS is_absolute, nullif(lower(u.scheme), '') AS scheme,
    nullif(split_part(regexp_extract(u.authority, '(?s)(.*)@', 1), ':', 1), '') AS username,
    nullif(lower(regexp_replace(server, ':\d{1,5}$', '')), '') AS host,
    TRY_CAST(regexp_extract(server, ':(\d{1,5})$', 1) AS INT) AS port,
    nullif(u.path, '') AS path, nullif(u.query, '') AS query, nullif(u.fragment, '') AS fragment
FROM servers
