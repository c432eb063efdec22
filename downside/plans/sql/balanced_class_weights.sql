-- Per label among train rows: row count and balanced weight.
SELECT label, count(*) AS "rows",
       CAST(sum(count(*)) OVER () AS DOUBLE) / (count(*) OVER () * count(*)) AS weight
FROM training_matrix WHERE split = 'train'
GROUP BY label
