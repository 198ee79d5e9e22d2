-- Stock rule per distinct request judged alone against stored stock.
WITH r AS (SELECT DISTINCT * FROM order_requests),
need AS (SELECT menu_id, stock_id, SUM(CAST(amount AS BIGINT)) AS amount FROM recipes GROUP BY 1, 2),
av AS (SELECT stock_id, CASE WHEN unit = 'pcs' THEN CAST(quantity AS BIGINT)
                             ELSE CAST(quantity AS BIGINT) * 1000 + loose_grams END AS available FROM ingredient_stock),
s AS (
  SELECT r.request_id, count(*) FILTER (WHERE n.amount * r.portions > av.available) AS short_items
  FROM r JOIN need n ON n.menu_id = r.menu_id JOIN av ON av.stock_id = n.stock_id
  WHERE r.portions IS NOT NULL GROUP BY 1
)
SELECT r.request_id, CAST(COALESCE(s.short_items, 0) AS INTEGER) AS short_items,
       CASE WHEN s.short_items > 0 THEN 'OUT_OF_STOCK' END AS reason
FROM r LEFT JOIN s ON s.request_id = r.request_id
