-- Receipt lines of delivered orders for customers who may receive a receipt.
WITH lines AS (
  SELECT d.delivery_id, o.order_id, o.customer_id, o.menu_id, o.total_price
  FROM meal_orders o JOIN schedules s ON s.order_id = o.order_id JOIN deliveries d ON d.schedule_id = s.schedule_id
  WHERE lower(d.delivery_status) = 'delivered'
), ok AS (
  SELECT c.customer_id, c.customer_name FROM customers c
  WHERE c.status IS NOT NULL AND lower(c.status) <> 'browsing'
    AND EXISTS (SELECT 1 FROM lines l WHERE l.customer_id = c.customer_id)
)
SELECT l.delivery_id, l.order_id, l.customer_id, ok.customer_name, m.menu_name, l.total_price
FROM lines l JOIN ok ON ok.customer_id = l.customer_id JOIN menus m ON m.menu_id = l.menu_id
