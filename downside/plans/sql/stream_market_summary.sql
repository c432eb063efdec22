-- Final result of the continuous market summary: the batch market summary.
SELECT * FROM build_market_summary
