-- Allergen-safe dishes whose single portion fits each customer's kcal left on 2025-12-01.
WITH daily AS (
  SELECT o.customer_id, SUM(CAST(m.kcal AS BIGINT) * o.portions) AS kcal
  FROM meal_orders o JOIN schedules s ON s.order_id = o.order_id JOIN menus m ON m.menu_id = o.menu_id
  WHERE s.delivery_date = DATE '2025-12-01' GROUP BY 1
), b AS (
  SELECT t.customer_id, c.customer_name, t.target_kcal, COALESCE(d.kcal, 0) AS scheduled_kcal,
         t.target_kcal - COALESCE(d.kcal, 0) AS remaining_kcal
  FROM targets t JOIN customers c ON c.customer_id = t.customer_id LEFT JOIN daily d ON d.customer_id = t.customer_id
), conf AS (
  SELECT DISTINCT a.customer_id, m.menu_id
  FROM allergies a JOIN menus m
    ON (m.allergen_category IS NOT NULL AND contains(lower(a.allergy_name), lower(m.allergen_category)))
    OR contains(lower(m.ingredients), lower(a.allergy_name))
)
SELECT b.customer_id, b.customer_name, b.target_kcal, b.scheduled_kcal, b.remaining_kcal,
       m.menu_id, m.menu_name, m.kcal, m.price
FROM b JOIN menus m ON m.kcal <= b.remaining_kcal
WHERE NOT EXISTS (SELECT 1 FROM conf WHERE conf.customer_id = b.customer_id AND conf.menu_id = m.menu_id)
