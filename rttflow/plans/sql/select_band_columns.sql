, ref AS (SELECT header FROM decided WHERE loaded ORDER BY file_name LIMIT 1),
h AS (SELECT generate_subscripts(header, 1) AS position, unnest(header) AS header FROM ref)
SELECT CAST(position AS INTEGER) AS position, header,
       regexp_replace(lower(trim(header)), '\s+', '_', 'g') AS source_column
FROM h WHERE regexp_matches(header, '^Gt [0-9]+')
