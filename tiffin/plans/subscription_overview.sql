-- Customers per lower-cased status with targets, allergies and orders.
SELECT lower(c.status) AS status, count(*) AS customers,
       count(*) FILTER (WHERE c.customer_id IN (SELECT customer_id FROM targets)) AS with_target,
       count(*) FILTER (WHERE c.customer_id IN (SELECT customer_id FROM allergies)) AS with_allergy,
       count(*) FILTER (WHERE c.customer_id IN (SELECT customer_id FROM meal_orders)) AS ordering
FROM customers c GROUP BY 1
