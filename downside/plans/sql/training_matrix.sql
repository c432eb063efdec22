-- Complete dataset rows with feature list, label, chronological split and balanced train weights.
SELECT date, ticker, features, label, split, weight FROM _training_rows
