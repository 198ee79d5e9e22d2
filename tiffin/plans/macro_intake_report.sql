-- Macros scheduled per customer and delivery date against the stored targets.
WITH eaten AS (
  SELECT o.customer_id, s.delivery_date,
         sum(coalesce(x.protein_g, 0) * o.portions) AS protein_g, sum(coalesce(x.fat_g, 0) * o.portions) AS fat_g,
         sum(coalesce(x.carb_g, 0) * o.portions) AS carb_g,
         count(*) FILTER (x.protein_g IS NULL OR x.fat_g IS NULL OR x.carb_g IS NULL) AS unknown_meals
  FROM meal_orders o JOIN schedules s ON s.order_id = o.order_id JOIN menus m ON m.menu_id = o.menu_id
  LEFT JOIN menu_macros x ON x.menu_id = o.menu_id
  GROUP BY 1, 2)
SELECT e.customer_id, e.delivery_date, e.protein_g, e.fat_g, e.carb_g, t.protein_g - e.protein_g AS protein_gap,
       t.fat_g - e.fat_g AS fat_gap, t.carb_g - e.carb_g AS carb_gap, e.unknown_meals
FROM eaten e JOIN targets t ON t.customer_id = e.customer_id
