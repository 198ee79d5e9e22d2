-- Customers with orders whose status is no longer subscribed.
SELECT c.customer_id, c.status, count(*) AS orders, max(o.ordered_at) AS last_ordered_at
FROM customers c JOIN meal_orders o ON o.customer_id = c.customer_id
WHERE c.status IS NULL OR lower(c.status) <> 'subscribed'
GROUP BY c.customer_id, c.status
