-- The values of the CSV firewall's lines, named by their layout.
-- uses: headers
WITH layouts AS (
    SELECT log_type, ordinal, field_name, row_number() OVER (PARTITION BY log_type, field_name ORDER BY ordinal) AS nth
    FROM field_catalog WHERE product = 'panos'
), cut AS (
    SELECT listener, line_id, list_transform(
        regexp_extract_all(',' || message, ',("(?:[^"]|"")*|[^,]*)', 1),
        lambda cell: CASE WHEN cell LIKE '"%' THEN replace(cell[2:], '""', '"') ELSE cell END
    ) AS cells
    FROM headers WHERE listener = 'panos'
), aligned AS (
    SELECT * REPLACE (CASE WHEN cells[3] IN (SELECT log_type FROM layouts) THEN cells ELSE cells[2:] END AS cells)
    FROM cut
)
SELECT
    listener, line_id, ordinal AS place,
    CASE nth WHEN 1 THEN field_name ELSE field_name || '_' || nth END AS name, cells[ordinal + 1] AS text
FROM aligned JOIN layouts ON log_type = cells[3]
WHERE field_name <> 'FUTURE_USE'
