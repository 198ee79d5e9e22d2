-- Non-null references without a parent row, across all declared relations.
SELECT 'targets.customer_id>customers' AS relation, CAST(c.customer_id AS BIGINT) AS child_key, CAST(c.customer_id AS BIGINT) AS missing FROM targets c WHERE c.customer_id IS NOT NULL AND c.customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
UNION ALL
SELECT 'allergies.customer_id>customers' AS relation, CAST(c.allergy_id AS BIGINT) AS child_key, CAST(c.customer_id AS BIGINT) AS missing FROM allergies c WHERE c.customer_id IS NOT NULL AND c.customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
UNION ALL
SELECT 'recipes.menu_id>menus' AS relation, CAST(c.recipe_id AS BIGINT) AS child_key, CAST(c.menu_id AS BIGINT) AS missing FROM recipes c WHERE c.menu_id IS NOT NULL AND c.menu_id NOT IN (SELECT menu_id FROM menus WHERE menu_id IS NOT NULL)
UNION ALL
SELECT 'recipes.stock_id>ingredient_stock' AS relation, CAST(c.recipe_id AS BIGINT) AS child_key, CAST(c.stock_id AS BIGINT) AS missing FROM recipes c WHERE c.stock_id IS NOT NULL AND c.stock_id NOT IN (SELECT stock_id FROM ingredient_stock WHERE stock_id IS NOT NULL)
UNION ALL
SELECT 'meal_orders.customer_id>customers' AS relation, CAST(c.order_id AS BIGINT) AS child_key, CAST(c.customer_id AS BIGINT) AS missing FROM meal_orders c WHERE c.customer_id IS NOT NULL AND c.customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
UNION ALL
SELECT 'meal_orders.menu_id>menus' AS relation, CAST(c.order_id AS BIGINT) AS child_key, CAST(c.menu_id AS BIGINT) AS missing FROM meal_orders c WHERE c.menu_id IS NOT NULL AND c.menu_id NOT IN (SELECT menu_id FROM menus WHERE menu_id IS NOT NULL)
UNION ALL
SELECT 'schedules.order_id>meal_orders' AS relation, CAST(c.schedule_id AS BIGINT) AS child_key, CAST(c.order_id AS BIGINT) AS missing FROM schedules c WHERE c.order_id IS NOT NULL AND c.order_id NOT IN (SELECT order_id FROM meal_orders WHERE order_id IS NOT NULL)
UNION ALL
SELECT 'schedules.customer_id>customers' AS relation, CAST(c.schedule_id AS BIGINT) AS child_key, CAST(c.customer_id AS BIGINT) AS missing FROM schedules c WHERE c.customer_id IS NOT NULL AND c.customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
UNION ALL
SELECT 'schedules.menu_id>menus' AS relation, CAST(c.schedule_id AS BIGINT) AS child_key, CAST(c.menu_id AS BIGINT) AS missing FROM schedules c WHERE c.menu_id IS NOT NULL AND c.menu_id NOT IN (SELECT menu_id FROM menus WHERE menu_id IS NOT NULL)
UNION ALL
SELECT 'schedules.courier_id>couriers' AS relation, CAST(c.schedule_id AS BIGINT) AS child_key, CAST(c.courier_id AS BIGINT) AS missing FROM schedules c WHERE c.courier_id IS NOT NULL AND c.courier_id NOT IN (SELECT courier_id FROM couriers WHERE courier_id IS NOT NULL)
UNION ALL
SELECT 'deliveries.schedule_id>schedules' AS relation, CAST(c.delivery_id AS BIGINT) AS child_key, CAST(c.schedule_id AS BIGINT) AS missing FROM deliveries c WHERE c.schedule_id IS NOT NULL AND c.schedule_id NOT IN (SELECT schedule_id FROM schedules WHERE schedule_id IS NOT NULL)
UNION ALL
SELECT 'deliveries.courier_id>couriers' AS relation, CAST(c.delivery_id AS BIGINT) AS child_key, CAST(c.courier_id AS BIGINT) AS missing FROM deliveries c WHERE c.courier_id IS NOT NULL AND c.courier_id NOT IN (SELECT courier_id FROM couriers WHERE courier_id IS NOT NULL)
