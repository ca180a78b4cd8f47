WITH lines AS (
    SELECT path, regexp_extract(content, '^\x{FEFF}?([^\n]*?)\r?(?:\n|$)', 1) AS line
    FROM reference_files
    WHERE ends_with(path, '.csv') AND content <> ''
), fields AS (
    SELECT path, unnest(found) AS field, generate_subscripts(found, 1)::INTEGER AS position
    FROM (SELECT path, regexp_extract_all(line || ',', '("[^"]*"|[^,]*),', 1) AS found FROM lines)
), named AS (
    SELECT
        path,
        position,
        regexp_replace(field, '^"(.*)"$', '\1') AS raw_name,
        CASE WHEN starts_with(raw_name, '_') THEN '_' ELSE '' END
            || lower(trim(regexp_replace(replace(raw_name, '³', '3'), '[^A-Za-z0-9]+', '_', 'g'), '_'))
            AS clean_name
    FROM fields
)
SELECT *, count(*) OVER (PARTITION BY path, clean_name) > 1 AS collides FROM named
