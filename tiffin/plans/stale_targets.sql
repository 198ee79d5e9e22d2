-- Stored targets that differ from the formula applied to current body data.
WITH k AS (
  SELECT customer_id,
         CAST(ROUND(weight_kg * 10 + height_cm * 6.25 - CAST(age AS DECIMAL(12,0)) * 5
                    + CASE WHEN lower(sex) = 'm' THEN 5 ELSE -161 END, 0) AS INTEGER) AS kcal
  FROM customers
  WHERE weight_kg IS NOT NULL AND height_cm IS NOT NULL AND age IS NOT NULL
), m AS (
  SELECT customer_id, kcal,
         ROUND(CAST(kcal AS DECIMAL(18,0)) * 0.0375, 2) AS p,
         CAST(sign(kcal) * ((abs(CAST(kcal AS BIGINT)) * 50 + 9) // 18) AS DECIMAL(18,0)) * 0.01 AS f,
         ROUND(CAST(kcal AS DECIMAL(18,0)) * 0.15, 2) AS c
  FROM k
), ok AS (
  SELECT * FROM m WHERE abs(p) <= 999.99 AND abs(f) <= 999.99 AND abs(c) <= 999.99
)
SELECT t.customer_id, t.target_kcal AS stored_kcal, ok.kcal AS computed_kcal,
       CAST(t.target_kcal AS BIGINT) - ok.kcal AS kcal_diff,
       (t.protein_g <> ok.p OR t.fat_g <> ok.f OR t.carb_g <> ok.c) AS macros_differ
FROM targets t JOIN ok ON ok.customer_id = t.customer_id
WHERE t.target_kcal <> ok.kcal OR t.protein_g <> ok.p OR t.fat_g <> ok.f OR t.carb_g <> ok.c
