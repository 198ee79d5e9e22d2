-- Calorie status on every scheduled day of every customer with a target.
WITH daily AS (
  SELECT o.customer_id, s.delivery_date, SUM(CAST(m.kcal AS BIGINT) * o.portions) AS kcal
  FROM meal_orders o JOIN schedules s ON s.order_id = o.order_id JOIN menus m ON m.menu_id = o.menu_id
  GROUP BY 1, 2
)
SELECT d.customer_id, d.delivery_date, c.customer_name, t.target_kcal, d.kcal AS scheduled_kcal,
       t.target_kcal - d.kcal AS gap,
       CASE WHEN d.kcal = 0 THEN 'NO_INTAKE'
            WHEN t.target_kcal - d.kcal > 150 THEN 'DEFICIT'
            WHEN t.target_kcal - d.kcal >= -150 THEN 'ON_TARGET'
            ELSE 'SURPLUS' END AS status
FROM daily d JOIN targets t ON t.customer_id = d.customer_id
LEFT JOIN customers c ON c.customer_id = d.customer_id
