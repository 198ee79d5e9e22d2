-- Valid requests appended as orders with ids after the largest existing order id.
WITH r AS (SELECT DISTINCT * FROM order_requests),
v AS (SELECT r.*, m.price FROM r JOIN menus m ON m.menu_id = r.menu_id
      WHERE lower(r.slot) IN ('breakfast', 'lunch', 'dinner') AND r.portions IS NOT NULL)
SELECT request_id,
       (SELECT COALESCE(max(order_id), 0) FROM meal_orders) + row_number() OVER (ORDER BY requested_at, request_id) AS order_id,
       requested_at AS ordered_at, lower(slot) AS slot, CAST(price AS BIGINT) * portions AS total_price
FROM v
