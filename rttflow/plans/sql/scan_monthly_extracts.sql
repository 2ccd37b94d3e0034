SELECT * FROM waitlist_rows WHERE source_file LIKE '%-full-extract.csv'
