SELECT source_column, band_id FROM bands
