SELECT * FROM cl
