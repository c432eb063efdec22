-- Final result of the continuous CSV load: exactly the good parsed rows.
SELECT * FROM load_price_files
