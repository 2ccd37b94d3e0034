-- Geography additions to the shared definitions: care board and region tables
-- (first lookup row by object_id) and the region each provider reaches.
,
icb_map AS (
    SELECT icb_ref AS icb_code, icb_name, region_ref AS region_code FROM geo_lookup
    QUALIFY row_number() OVER (PARTITION BY icb_ref ORDER BY object_id) = 1
),
regions AS (
    SELECT region_ref AS region_code, region_name FROM geo_lookup
    QUALIFY row_number() OVER (PARTITION BY region_ref ORDER BY object_id) = 1
),
provider_regions AS (
    SELECT p.provider_code, r.region_name
    FROM providers p
    JOIN icb_map i ON p.provider_parent_code = i.icb_code
    JOIN regions r ON r.region_code = i.region_code
)
