-- Train rows whose ten-row label horizon reaches the first test date.
WITH first_test AS (SELECT min(date) AS first_test_date FROM _training_rows WHERE split = 'test')
SELECT count(*) FILTER (WHERE split = 'train') AS train_rows,
       count(*) FILTER (WHERE split = 'test') AS test_rows,
       (SELECT first_test_date FROM first_test) AS first_test_date,
       count(*) FILTER (WHERE split = 'train' AND horizon_date >= (SELECT first_test_date FROM first_test)) AS overlapping_train_rows
FROM _training_rows
