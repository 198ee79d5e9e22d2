-- Borrow whole kilograms for kg rows with negative loose grams.
SELECT stock_id, admin_id, ingredient_name, unit,
       CAST(CASE WHEN unit <> 'pcs' AND loose_grams < 0 THEN quantity - (-loose_grams + 999) // 1000 ELSE quantity END AS BIGINT) AS quantity,
       CAST(CASE WHEN unit <> 'pcs' AND loose_grams < 0 THEN loose_grams + 1000 * ((-loose_grams + 999) // 1000)
                 ELSE loose_grams END AS BIGINT) AS loose_grams
FROM ingredient_stock
