-- Ingredient amounts needed per delivery date for all scheduled orders.
WITH p AS (
  SELECT s.schedule_id, s.delivery_date, o.menu_id, o.portions
  FROM schedules s JOIN meal_orders o ON o.order_id = s.order_id
),
lines AS (SELECT menu_id, stock_id, SUM(CAST(amount AS BIGINT)) AS amount FROM recipes GROUP BY 1, 2),
x AS (SELECT p.delivery_date, l.stock_id, l.amount * p.portions AS needed, p.portions FROM p JOIN lines l ON l.menu_id = p.menu_id)
SELECT x.delivery_date, x.stock_id, st.ingredient_name, st.unit, SUM(x.needed) AS needed, SUM(x.portions) AS portions
FROM x LEFT JOIN ingredient_stock st ON st.stock_id = x.stock_id
GROUP BY x.delivery_date, x.stock_id, st.ingredient_name, st.unit
