SELECT icb_code, icb_name, region_code FROM icb_map
