-- Stock after the recipe usage of orders placed since 2025-11-30 00:00:00, borrowing kg for negative grams.
WITH b AS (SELECT * FROM meal_orders WHERE ordered_at >= TIMESTAMP '2025-11-30 00:00:00'),
u AS (
  SELECT r.stock_id, SUM(CAST(r.amount AS BIGINT) * b.portions) AS usage
  FROM b JOIN recipes r ON r.menu_id = b.menu_id GROUP BY 1
),
n AS (
  SELECT s.stock_id, s.admin_id, s.ingredient_name, s.unit, u.stock_id IS NOT NULL AS touched,
         CASE WHEN s.unit = 'pcs' THEN s.quantity - COALESCE(u.usage, 0) ELSE s.quantity END AS q,
         CASE WHEN s.unit = 'pcs' THEN s.loose_grams ELSE s.loose_grams - COALESCE(u.usage, 0) END AS g
  FROM ingredient_stock s LEFT JOIN u ON u.stock_id = s.stock_id
)
SELECT stock_id, admin_id, ingredient_name, unit,
       CAST(CASE WHEN touched AND unit <> 'pcs' AND g < 0 THEN q - (-g + 999) // 1000 ELSE q END AS BIGINT) AS quantity,
       CAST(CASE WHEN touched AND unit <> 'pcs' AND g < 0 THEN g + 1000 * ((-g + 999) // 1000) ELSE g END AS BIGINT) AS loose_grams
FROM n
