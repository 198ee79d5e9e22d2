-- Ten most ordered dishes per calendar month (exact counts, ties to the lower menu id).
WITH c AS (SELECT CAST(date_trunc('month', ordered_at) AS DATE) AS month, menu_id, count(*) AS n FROM meal_orders GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY n DESC, menu_id) AS rk FROM c)
SELECT month, menu_id, CAST(rk AS INTEGER) AS rank, n AS approx_orders FROM r WHERE rk <= 10
