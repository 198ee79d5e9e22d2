-- Order volume, spend and first and last order per customer.
SELECT customer_id, count(*) AS orders, SUM(portions) AS portions, SUM(CAST(total_price AS BIGINT)) AS spend,
       count(DISTINCT CAST(ordered_at AS DATE)) AS active_days, min(ordered_at) AS first_ordered_at,
       max(ordered_at) AS last_ordered_at
FROM meal_orders GROUP BY 1
