-- Each customer's three most ordered dishes, ties to the lower menu id.
WITH c AS (SELECT customer_id, menu_id, count(*) AS orders FROM meal_orders GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY orders DESC, menu_id) AS rk FROM c)
SELECT customer_id, CAST(rk AS INTEGER) AS rank, menu_id, orders FROM r WHERE rk <= 3
