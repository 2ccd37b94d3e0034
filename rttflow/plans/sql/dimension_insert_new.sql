SELECT * FROM providers
