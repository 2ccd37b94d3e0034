SELECT * FROM commissioners
