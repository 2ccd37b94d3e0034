SELECT DISTINCT provider_parent_code, provider_parent_name
FROM providers
WHERE provider_parent_code IS NULL OR provider_parent_code NOT IN (SELECT icb_ref FROM geo_lookup)
ORDER BY provider_parent_code NULLS FIRST, provider_parent_name NULLS FIRST
LIMIT 10
