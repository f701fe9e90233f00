SELECT * FROM dataset
