-- Final result of the continuous staging: exactly the staged rows.
SELECT * FROM stage_prices
