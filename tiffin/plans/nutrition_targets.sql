-- Mifflin-St Jeor targets with exact decimal rounding half away from zero.
WITH k AS (
  SELECT customer_id,
         weight_kg IS NULL OR height_cm IS NULL OR age IS NULL AS missing,
         CAST(ROUND(weight_kg * 10 + height_cm * 6.25 - CAST(age AS DECIMAL(12,0)) * 5
                    + CASE WHEN lower(sex) = 'm' THEN 5 ELSE -161 END, 0) AS INTEGER) AS kcal
  FROM customers
), m AS (
  SELECT customer_id, missing, CASE WHEN NOT missing THEN kcal END AS t,
         ROUND(CAST(kcal AS DECIMAL(18,0)) * 0.0375, 2) AS p,
         CAST(sign(kcal) * ((abs(CAST(kcal AS BIGINT)) * 50 + 9) // 18) AS DECIMAL(18,0)) * 0.01 AS f,
         ROUND(CAST(kcal AS DECIMAL(18,0)) * 0.15, 2) AS c
  FROM k
), r AS (
  SELECT *, CASE WHEN missing THEN 'BODY_DATA_MISSING'
                 WHEN abs(p) > 999.99 OR abs(f) > 999.99 OR abs(c) > 999.99 THEN 'OUT_OF_RANGE' END AS reason
  FROM m
)
SELECT customer_id, t AS target_kcal,
       CASE WHEN reason IS NULL THEN CAST(p AS DECIMAL(5,2)) END AS protein_g,
       CASE WHEN reason IS NULL THEN CAST(f AS DECIMAL(5,2)) END AS fat_g,
       CASE WHEN reason IS NULL THEN CAST(c AS DECIMAL(5,2)) END AS carb_g,
       reason
FROM r
