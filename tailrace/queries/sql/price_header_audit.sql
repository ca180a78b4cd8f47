WITH texts AS (
    SELECT path, list_filter(regexp_split_to_array(ltrim(content, chr(65279)), '\r?\n'),
                             lambda line: trim(line) <> '') AS lines
    FROM price_files
), parsed AS (
    SELECT
        path,
        len(lines) AS lines,
        list_transform(regexp_extract_all(texts.lines[1] || ',', '("[^"]*"|[^,]*),', 1),
                       lambda field: lower(regexp_replace(field, '^"(.*)"$', '\1'))) AS fields,
        ['tradingdate', 'tradingperiod', 'pointofconnection', 'dollarspermegawatthour'] AS expected
    FROM texts
)
SELECT
    path,
    CASE WHEN lines = 0 THEN 'empty'
         WHEN fields = expected THEN 'ok'
         WHEN list_sort(fields) = list_sort(expected) THEN 'reordered'
         WHEN fields[1:4] = expected THEN 'extra_columns'
         ELSE 'unknown_columns' END AS status,
    coalesce(len(fields), 0)::INTEGER AS header_fields,
    greatest(lines - 1, 0) AS data_rows
FROM parsed
