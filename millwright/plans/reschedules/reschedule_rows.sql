SELECT * FROM ${maintenance_rows} WHERE place > 1
