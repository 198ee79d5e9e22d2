-- Orders of dishes priced strictly above the unweighted mean catalogue price (price * n > sum, exactly).
SELECT o.order_id, o.customer_id, o.menu_id, o.total_price
FROM meal_orders o
WHERE o.menu_id IN (SELECT menu_id FROM menus
                    WHERE CAST(price AS BIGINT) * (SELECT count(*) FROM menus) > (SELECT SUM(CAST(price AS BIGINT)) FROM menus))
