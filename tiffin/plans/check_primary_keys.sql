-- Null or repeated first-column keys in every table.
SELECT 'menus' AS table_name, CAST(menu_id AS BIGINT) AS key_value, count(*) AS n FROM menus GROUP BY CAST(menu_id AS BIGINT) HAVING CAST(menu_id AS BIGINT) IS NULL OR count(*) > 1
UNION ALL
SELECT 'ingredient_stock' AS table_name, CAST(stock_id AS BIGINT) AS key_value, count(*) AS n FROM ingredient_stock GROUP BY CAST(stock_id AS BIGINT) HAVING CAST(stock_id AS BIGINT) IS NULL OR count(*) > 1
UNION ALL
SELECT 'recipes' AS table_name, CAST(recipe_id AS BIGINT) AS key_value, count(*) AS n FROM recipes GROUP BY CAST(recipe_id AS BIGINT) HAVING CAST(recipe_id AS BIGINT) IS NULL OR count(*) > 1
UNION ALL
SELECT 'customers' AS table_name, CAST(customer_id AS BIGINT) AS key_value, count(*) AS n FROM customers GROUP BY CAST(customer_id AS BIGINT) HAVING CAST(customer_id AS BIGINT) IS NULL OR count(*) > 1
UNION ALL
SELECT 'targets' AS table_name, CAST(customer_id AS BIGINT) AS key_value, count(*) AS n FROM targets GROUP BY CAST(customer_id AS BIGINT) HAVING CAST(customer_id AS BIGINT) IS NULL OR count(*) > 1
UNION ALL
SELECT 'allergies' AS table_name, CAST(allergy_id AS BIGINT) AS key_value, count(*) AS n FROM allergies GROUP BY CAST(allergy_id AS BIGINT) HAVING CAST(allergy_id AS BIGINT) IS NULL OR count(*) > 1
UNION ALL
SELECT 'couriers' AS table_name, CAST(courier_id AS BIGINT) AS key_value, count(*) AS n FROM couriers GROUP BY CAST(courier_id AS BIGINT) HAVING CAST(courier_id AS BIGINT) IS NULL OR count(*) > 1
UNION ALL
SELECT 'meal_orders' AS table_name, CAST(order_id AS BIGINT) AS key_value, count(*) AS n FROM meal_orders GROUP BY CAST(order_id AS BIGINT) HAVING CAST(order_id AS BIGINT) IS NULL OR count(*) > 1
UNION ALL
SELECT 'schedules' AS table_name, CAST(schedule_id AS BIGINT) AS key_value, count(*) AS n FROM schedules GROUP BY CAST(schedule_id AS BIGINT) HAVING CAST(schedule_id AS BIGINT) IS NULL OR count(*) > 1
UNION ALL
SELECT 'deliveries' AS table_name, CAST(delivery_id AS BIGINT) AS key_value, count(*) AS n FROM deliveries GROUP BY CAST(delivery_id AS BIGINT) HAVING CAST(delivery_id AS BIGINT) IS NULL OR count(*) > 1
UNION ALL
SELECT 'order_requests' AS table_name, CAST(request_id AS BIGINT) AS key_value, count(*) AS n FROM order_requests GROUP BY CAST(request_id AS BIGINT) HAVING CAST(request_id AS BIGINT) IS NULL OR count(*) > 1
UNION ALL
SELECT 'confirm_requests' AS table_name, CAST(request_id AS BIGINT) AS key_value, count(*) AS n FROM confirm_requests GROUP BY CAST(request_id AS BIGINT) HAVING CAST(request_id AS BIGINT) IS NULL OR count(*) > 1
