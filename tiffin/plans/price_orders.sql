-- Price and calories of every distinct request from today's menu.
WITH r AS (SELECT DISTINCT * FROM order_requests)
SELECT r.request_id, CAST(m.price AS BIGINT) * r.portions AS total_price, CAST(m.kcal AS BIGINT) * r.portions AS order_kcal,
       CASE WHEN m.menu_id IS NULL THEN 'MENU_NOT_FOUND' END AS reason
FROM r LEFT JOIN menus m ON m.menu_id = r.menu_id
