SELECT region_code, region_name FROM regions
