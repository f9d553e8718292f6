-- Every stored training row, unchanged.
SELECT * FROM training_rows
