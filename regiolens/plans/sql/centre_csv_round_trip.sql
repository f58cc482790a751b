SELECT * FROM centre_rows
