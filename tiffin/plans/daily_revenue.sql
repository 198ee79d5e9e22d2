-- Orders, portions, revenue and buyers per order date and slot.
SELECT CAST(ordered_at AS DATE) AS order_date, slot, count(*) AS orders, SUM(portions) AS portions,
       SUM(CAST(total_price AS BIGINT)) AS revenue, count(DISTINCT customer_id) AS customers
FROM meal_orders GROUP BY 1, 2
