SELECT * FROM geo_lookup
