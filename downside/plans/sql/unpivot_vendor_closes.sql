-- Wide vendor batches as one row per batch row and symbol position; close kept as delivered.
SELECT batch_id, requested_at, CAST(bar_date AS DATE) AS date, symbols[i] AS ticker, close[i] AS adj_close
FROM vendor_frames, range(1, len(symbols) + 1) AS r(i)
WHERE close IS NOT NULL
