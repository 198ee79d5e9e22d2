-- Orders, portions, revenue and buyers per dish id found in menus or orders.
WITH a AS (
  SELECT menu_id, count(*) AS orders, SUM(portions) AS portions, SUM(CAST(total_price AS BIGINT)) AS revenue,
         count(DISTINCT customer_id) AS customers
  FROM meal_orders GROUP BY 1
), ids AS (SELECT menu_id FROM menus UNION SELECT menu_id FROM meal_orders)
SELECT ids.menu_id, m.menu_name, COALESCE(a.orders, 0) AS orders, COALESCE(a.portions, 0) AS portions,
       COALESCE(a.revenue, 0) AS revenue, COALESCE(a.customers, 0) AS customers
FROM ids LEFT JOIN menus m ON m.menu_id = ids.menu_id LEFT JOIN a ON a.menu_id = ids.menu_id
