-- Orders whose stored total differs from today's price times portions.
SELECT o.order_id, o.menu_id, o.total_price, CAST(m.price AS BIGINT) * o.portions AS current_total,
       o.total_price - CAST(m.price AS BIGINT) * o.portions AS diff
FROM meal_orders o JOIN menus m ON m.menu_id = o.menu_id
WHERE o.total_price <> CAST(m.price AS BIGINT) * o.portions
