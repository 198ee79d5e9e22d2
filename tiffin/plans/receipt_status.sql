-- Whether each customer may receive a receipt, with the count of delivered lines.
WITH lines AS (
  SELECT o.customer_id, count(*) AS n
  FROM meal_orders o JOIN schedules s ON s.order_id = o.order_id JOIN deliveries d ON d.schedule_id = s.schedule_id
  WHERE lower(d.delivery_status) = 'delivered' GROUP BY 1
), j AS (
  SELECT c.customer_id, c.status, COALESCE(l.n, 0) AS n,
         CASE WHEN c.status IS NULL THEN 'UNKNOWN_CUSTOMER' WHEN lower(c.status) = 'browsing' THEN 'NOT_SUBSCRIBED'
              WHEN COALESCE(l.n, 0) = 0 THEN 'NO_COMPLETED_ORDERS' END AS reason
  FROM customers c LEFT JOIN lines l ON l.customer_id = c.customer_id
)
SELECT customer_id, CASE WHEN reason IN ('UNKNOWN_CUSTOMER', 'NOT_SUBSCRIBED') THEN NULL ELSE n END AS completed_orders, reason
FROM j
