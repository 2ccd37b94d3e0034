, lf AS (SELECT file_name, header FROM decided WHERE loaded),
ref AS (SELECT header AS ref FROM lf ORDER BY file_name LIMIT 1)
SELECT file_name,
       CAST(len(list_filter(header, lambda x: regexp_matches(x, '^Gt [0-9]+'))) AS INTEGER) AS band_columns,
       CAST(len(list_filter(ref, lambda x: regexp_matches(x, '^Gt [0-9]+') AND NOT list_contains(header, x))) AS INTEGER) AS missing_bands,
       CAST(len(list_filter(header, lambda x: regexp_matches(x, '^Gt [0-9]+') AND NOT list_contains(ref, x))) AS INTEGER) AS extra_bands,
       CAST(len(list_filter(header, lambda x: NOT regexp_matches(x, '^Gt [0-9]+') AND NOT list_contains(ref, x))) AS INTEGER) AS extra_other,
       list_filter(header, lambda x: list_contains(ref, x)) <> list_filter(ref, lambda x: list_contains(header, x)) AS reordered
FROM lf, ref
