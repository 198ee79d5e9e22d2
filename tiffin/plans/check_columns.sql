-- Not-null, allowed-value and length breaches of the declared column rules.
SELECT 'menus' AS table_name, CAST(menu_id AS BIGINT) AS row_key, 'menu_id' AS column_name, 'NOT_NULL' AS rule FROM menus WHERE menu_id IS NULL
UNION ALL
SELECT 'menus' AS table_name, CAST(menu_id AS BIGINT) AS row_key, 'menu_name' AS column_name, 'NOT_NULL' AS rule FROM menus WHERE menu_name IS NULL
UNION ALL
SELECT 'menus', CAST(menu_id AS BIGINT), 'menu_name', 'LENGTH' FROM menus WHERE length(menu_name) > 100
UNION ALL
SELECT 'menus' AS table_name, CAST(menu_id AS BIGINT) AS row_key, 'price' AS column_name, 'NOT_NULL' AS rule FROM menus WHERE price IS NULL
UNION ALL
SELECT 'menus' AS table_name, CAST(menu_id AS BIGINT) AS row_key, 'kcal' AS column_name, 'NOT_NULL' AS rule FROM menus WHERE kcal IS NULL
UNION ALL
SELECT 'menus', CAST(menu_id AS BIGINT), 'allergen_category', 'LENGTH' FROM menus WHERE length(allergen_category) > 100
UNION ALL
SELECT 'menus' AS table_name, CAST(menu_id AS BIGINT) AS row_key, 'ingredients' AS column_name, 'NOT_NULL' AS rule FROM menus WHERE ingredients IS NULL
UNION ALL
SELECT 'ingredient_stock' AS table_name, CAST(stock_id AS BIGINT) AS row_key, 'stock_id' AS column_name, 'NOT_NULL' AS rule FROM ingredient_stock WHERE stock_id IS NULL
UNION ALL
SELECT 'ingredient_stock' AS table_name, CAST(stock_id AS BIGINT) AS row_key, 'admin_id' AS column_name, 'NOT_NULL' AS rule FROM ingredient_stock WHERE admin_id IS NULL
UNION ALL
SELECT 'ingredient_stock' AS table_name, CAST(stock_id AS BIGINT) AS row_key, 'ingredient_name' AS column_name, 'NOT_NULL' AS rule FROM ingredient_stock WHERE ingredient_name IS NULL
UNION ALL
SELECT 'ingredient_stock', CAST(stock_id AS BIGINT), 'ingredient_name', 'LENGTH' FROM ingredient_stock WHERE length(ingredient_name) > 100
UNION ALL
SELECT 'ingredient_stock' AS table_name, CAST(stock_id AS BIGINT) AS row_key, 'unit' AS column_name, 'NOT_NULL' AS rule FROM ingredient_stock WHERE unit IS NULL
UNION ALL
SELECT 'ingredient_stock', CAST(stock_id AS BIGINT), 'unit', 'ENUM' FROM ingredient_stock WHERE unit IS NOT NULL AND lower(unit) NOT IN ('kg', 'pcs')
UNION ALL
SELECT 'ingredient_stock' AS table_name, CAST(stock_id AS BIGINT) AS row_key, 'quantity' AS column_name, 'NOT_NULL' AS rule FROM ingredient_stock WHERE quantity IS NULL
UNION ALL
SELECT 'ingredient_stock' AS table_name, CAST(stock_id AS BIGINT) AS row_key, 'loose_grams' AS column_name, 'NOT_NULL' AS rule FROM ingredient_stock WHERE loose_grams IS NULL
UNION ALL
SELECT 'recipes' AS table_name, CAST(recipe_id AS BIGINT) AS row_key, 'recipe_id' AS column_name, 'NOT_NULL' AS rule FROM recipes WHERE recipe_id IS NULL
UNION ALL
SELECT 'recipes' AS table_name, CAST(recipe_id AS BIGINT) AS row_key, 'menu_id' AS column_name, 'NOT_NULL' AS rule FROM recipes WHERE menu_id IS NULL
UNION ALL
SELECT 'recipes' AS table_name, CAST(recipe_id AS BIGINT) AS row_key, 'stock_id' AS column_name, 'NOT_NULL' AS rule FROM recipes WHERE stock_id IS NULL
UNION ALL
SELECT 'recipes' AS table_name, CAST(recipe_id AS BIGINT) AS row_key, 'amount' AS column_name, 'NOT_NULL' AS rule FROM recipes WHERE amount IS NULL
UNION ALL
SELECT 'customers' AS table_name, CAST(customer_id AS BIGINT) AS row_key, 'customer_id' AS column_name, 'NOT_NULL' AS rule FROM customers WHERE customer_id IS NULL
UNION ALL
SELECT 'customers' AS table_name, CAST(customer_id AS BIGINT) AS row_key, 'customer_name' AS column_name, 'NOT_NULL' AS rule FROM customers WHERE customer_name IS NULL
UNION ALL
SELECT 'customers', CAST(customer_id AS BIGINT), 'customer_name', 'LENGTH' FROM customers WHERE length(customer_name) > 100
UNION ALL
SELECT 'customers' AS table_name, CAST(customer_id AS BIGINT) AS row_key, 'age' AS column_name, 'NOT_NULL' AS rule FROM customers WHERE age IS NULL
UNION ALL
SELECT 'customers' AS table_name, CAST(customer_id AS BIGINT) AS row_key, 'address' AS column_name, 'NOT_NULL' AS rule FROM customers WHERE address IS NULL
UNION ALL
SELECT 'customers', CAST(customer_id AS BIGINT), 'address', 'LENGTH' FROM customers WHERE length(address) > 255
UNION ALL
SELECT 'customers' AS table_name, CAST(customer_id AS BIGINT) AS row_key, 'weight_kg' AS column_name, 'NOT_NULL' AS rule FROM customers WHERE weight_kg IS NULL
UNION ALL
SELECT 'customers' AS table_name, CAST(customer_id AS BIGINT) AS row_key, 'height_cm' AS column_name, 'NOT_NULL' AS rule FROM customers WHERE height_cm IS NULL
UNION ALL
SELECT 'customers' AS table_name, CAST(customer_id AS BIGINT) AS row_key, 'sex' AS column_name, 'NOT_NULL' AS rule FROM customers WHERE sex IS NULL
UNION ALL
SELECT 'customers', CAST(customer_id AS BIGINT), 'sex', 'ENUM' FROM customers WHERE sex IS NOT NULL AND lower(sex) NOT IN ('m', 'f')
UNION ALL
SELECT 'customers' AS table_name, CAST(customer_id AS BIGINT) AS row_key, 'status' AS column_name, 'NOT_NULL' AS rule FROM customers WHERE status IS NULL
UNION ALL
SELECT 'customers', CAST(customer_id AS BIGINT), 'status', 'ENUM' FROM customers WHERE status IS NOT NULL AND lower(status) NOT IN ('subscribed', 'browsing')
UNION ALL
SELECT 'targets' AS table_name, CAST(customer_id AS BIGINT) AS row_key, 'customer_id' AS column_name, 'NOT_NULL' AS rule FROM targets WHERE customer_id IS NULL
UNION ALL
SELECT 'targets' AS table_name, CAST(customer_id AS BIGINT) AS row_key, 'nutritionist_id' AS column_name, 'NOT_NULL' AS rule FROM targets WHERE nutritionist_id IS NULL
UNION ALL
SELECT 'targets' AS table_name, CAST(customer_id AS BIGINT) AS row_key, 'target_kcal' AS column_name, 'NOT_NULL' AS rule FROM targets WHERE target_kcal IS NULL
UNION ALL
SELECT 'targets' AS table_name, CAST(customer_id AS BIGINT) AS row_key, 'protein_g' AS column_name, 'NOT_NULL' AS rule FROM targets WHERE protein_g IS NULL
UNION ALL
SELECT 'targets' AS table_name, CAST(customer_id AS BIGINT) AS row_key, 'fat_g' AS column_name, 'NOT_NULL' AS rule FROM targets WHERE fat_g IS NULL
UNION ALL
SELECT 'targets' AS table_name, CAST(customer_id AS BIGINT) AS row_key, 'carb_g' AS column_name, 'NOT_NULL' AS rule FROM targets WHERE carb_g IS NULL
UNION ALL
SELECT 'allergies' AS table_name, CAST(allergy_id AS BIGINT) AS row_key, 'allergy_id' AS column_name, 'NOT_NULL' AS rule FROM allergies WHERE allergy_id IS NULL
UNION ALL
SELECT 'allergies' AS table_name, CAST(allergy_id AS BIGINT) AS row_key, 'customer_id' AS column_name, 'NOT_NULL' AS rule FROM allergies WHERE customer_id IS NULL
UNION ALL
SELECT 'allergies' AS table_name, CAST(allergy_id AS BIGINT) AS row_key, 'allergy_name' AS column_name, 'NOT_NULL' AS rule FROM allergies WHERE allergy_name IS NULL
UNION ALL
SELECT 'allergies', CAST(allergy_id AS BIGINT), 'allergy_name', 'LENGTH' FROM allergies WHERE length(allergy_name) > 100
UNION ALL
SELECT 'couriers' AS table_name, CAST(courier_id AS BIGINT) AS row_key, 'courier_id' AS column_name, 'NOT_NULL' AS rule FROM couriers WHERE courier_id IS NULL
UNION ALL
SELECT 'couriers' AS table_name, CAST(courier_id AS BIGINT) AS row_key, 'courier_name' AS column_name, 'NOT_NULL' AS rule FROM couriers WHERE courier_name IS NULL
UNION ALL
SELECT 'couriers', CAST(courier_id AS BIGINT), 'courier_name', 'LENGTH' FROM couriers WHERE length(courier_name) > 100
UNION ALL
SELECT 'meal_orders' AS table_name, CAST(order_id AS BIGINT) AS row_key, 'order_id' AS column_name, 'NOT_NULL' AS rule FROM meal_orders WHERE order_id IS NULL
UNION ALL
SELECT 'meal_orders' AS table_name, CAST(order_id AS BIGINT) AS row_key, 'customer_id' AS column_name, 'NOT_NULL' AS rule FROM meal_orders WHERE customer_id IS NULL
UNION ALL
SELECT 'meal_orders' AS table_name, CAST(order_id AS BIGINT) AS row_key, 'menu_id' AS column_name, 'NOT_NULL' AS rule FROM meal_orders WHERE menu_id IS NULL
UNION ALL
SELECT 'meal_orders' AS table_name, CAST(order_id AS BIGINT) AS row_key, 'slot' AS column_name, 'NOT_NULL' AS rule FROM meal_orders WHERE slot IS NULL
UNION ALL
SELECT 'meal_orders', CAST(order_id AS BIGINT), 'slot', 'ENUM' FROM meal_orders WHERE slot IS NOT NULL AND lower(slot) NOT IN ('breakfast', 'lunch', 'dinner')
UNION ALL
SELECT 'meal_orders' AS table_name, CAST(order_id AS BIGINT) AS row_key, 'portions' AS column_name, 'NOT_NULL' AS rule FROM meal_orders WHERE portions IS NULL
UNION ALL
SELECT 'meal_orders' AS table_name, CAST(order_id AS BIGINT) AS row_key, 'ordered_at' AS column_name, 'NOT_NULL' AS rule FROM meal_orders WHERE ordered_at IS NULL
UNION ALL
SELECT 'meal_orders' AS table_name, CAST(order_id AS BIGINT) AS row_key, 'total_price' AS column_name, 'NOT_NULL' AS rule FROM meal_orders WHERE total_price IS NULL
UNION ALL
SELECT 'schedules' AS table_name, CAST(schedule_id AS BIGINT) AS row_key, 'schedule_id' AS column_name, 'NOT_NULL' AS rule FROM schedules WHERE schedule_id IS NULL
UNION ALL
SELECT 'schedules' AS table_name, CAST(schedule_id AS BIGINT) AS row_key, 'customer_id' AS column_name, 'NOT_NULL' AS rule FROM schedules WHERE customer_id IS NULL
UNION ALL
SELECT 'schedules' AS table_name, CAST(schedule_id AS BIGINT) AS row_key, 'menu_id' AS column_name, 'NOT_NULL' AS rule FROM schedules WHERE menu_id IS NULL
UNION ALL
SELECT 'schedules' AS table_name, CAST(schedule_id AS BIGINT) AS row_key, 'delivery_date' AS column_name, 'NOT_NULL' AS rule FROM schedules WHERE delivery_date IS NULL
UNION ALL
SELECT 'schedules', CAST(schedule_id AS BIGINT), 'dispatch_status', 'LENGTH' FROM schedules WHERE length(dispatch_status) > 100
UNION ALL
SELECT 'deliveries' AS table_name, CAST(delivery_id AS BIGINT) AS row_key, 'delivery_id' AS column_name, 'NOT_NULL' AS rule FROM deliveries WHERE delivery_id IS NULL
UNION ALL
SELECT 'deliveries' AS table_name, CAST(delivery_id AS BIGINT) AS row_key, 'schedule_id' AS column_name, 'NOT_NULL' AS rule FROM deliveries WHERE schedule_id IS NULL
UNION ALL
SELECT 'deliveries' AS table_name, CAST(delivery_id AS BIGINT) AS row_key, 'courier_id' AS column_name, 'NOT_NULL' AS rule FROM deliveries WHERE courier_id IS NULL
UNION ALL
SELECT 'deliveries' AS table_name, CAST(delivery_id AS BIGINT) AS row_key, 'delivery_status' AS column_name, 'NOT_NULL' AS rule FROM deliveries WHERE delivery_status IS NULL
UNION ALL
SELECT 'deliveries', CAST(delivery_id AS BIGINT), 'delivery_status', 'LENGTH' FROM deliveries WHERE length(delivery_status) > 50
UNION ALL
SELECT 'deliveries', CAST(delivery_id AS BIGINT), 'order_status', 'LENGTH' FROM deliveries WHERE length(order_status) > 50
