-- After runs covering the whole table, the stored features equal the batch features.
SELECT * FROM build_price_features
