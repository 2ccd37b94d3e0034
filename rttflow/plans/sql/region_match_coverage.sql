SELECT CAST(count(*) AS BIGINT) AS total_providers,
       CAST(count(*) FILTER (WHERE provider_parent_code IN (SELECT icb_ref FROM geo_lookup)) AS BIGINT) AS matched_providers
FROM providers
