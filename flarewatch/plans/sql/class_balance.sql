-- Rows and share per label value.
SELECT inflammation, count(*)::BIGINT AS rows, (count(*) / (SELECT count(*) FROM training_rows))::DOUBLE AS share
FROM training_rows GROUP BY inflammation
