-- Breaks of more than seven calendar days between consecutive distinct staged dates of a ticker.
WITH d AS (SELECT DISTINCT ticker, date FROM stage_prices WHERE date IS NOT NULL),
g AS (SELECT ticker, lag(date) OVER (PARTITION BY ticker ORDER BY date) AS gap_start, date AS gap_end FROM d)
SELECT ticker, gap_start, gap_end, CAST(gap_end - gap_start AS INTEGER) AS days
FROM g WHERE gap_end - gap_start > 7
