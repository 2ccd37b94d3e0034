SELECT band_id,
       CASE WHEN band_upper IS NULL THEN CAST(band_lower AS VARCHAR) || ' plus weeks'
            ELSE CAST(band_lower AS VARCHAR) || ' to ' || CAST(band_upper AS VARCHAR) || ' weeks' END AS band_label,
       CAST(band_lower AS SMALLINT) AS band_lower, CAST(band_upper AS SMALLINT) AS band_upper,
       breach_flag, source_column
FROM bands
