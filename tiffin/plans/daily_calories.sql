-- Scheduled kcal per customer and delivery date: every schedule of an order counts once.
SELECT o.customer_id, s.delivery_date, SUM(CAST(m.kcal AS BIGINT) * o.portions) AS kcal
FROM meal_orders o
JOIN schedules s ON s.order_id = o.order_id
JOIN menus m ON m.menu_id = o.menu_id
GROUP BY o.customer_id, s.delivery_date
