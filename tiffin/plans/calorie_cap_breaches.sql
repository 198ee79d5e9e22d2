-- Customer days scheduled strictly above the stored target.
WITH daily AS (
  SELECT o.customer_id, s.delivery_date, SUM(CAST(m.kcal AS BIGINT) * o.portions) AS kcal
  FROM meal_orders o JOIN schedules s ON s.order_id = o.order_id JOIN menus m ON m.menu_id = o.menu_id
  GROUP BY 1, 2
)
SELECT d.customer_id, d.delivery_date, d.kcal AS scheduled_kcal, t.target_kcal,
       d.kcal - t.target_kcal AS excess_kcal
FROM daily d JOIN targets t ON t.customer_id = d.customer_id
WHERE d.kcal > t.target_kcal
