-- Demand of all pending valid requests per ingredient against stock on hand.
WITH r AS (SELECT DISTINCT * FROM order_requests),
v AS (SELECT * FROM r WHERE lower(slot) IN ('breakfast', 'lunch', 'dinner') AND portions IS NOT NULL
                        AND menu_id IN (SELECT menu_id FROM menus)),
dem AS (SELECT rc.stock_id, SUM(CAST(rc.amount AS BIGINT) * v.portions) AS demand
        FROM v JOIN recipes rc ON rc.menu_id = v.menu_id GROUP BY 1),
s AS (SELECT stock_id, ingredient_name, unit,
             CASE WHEN unit = 'pcs' THEN CAST(quantity AS BIGINT) ELSE CAST(quantity AS BIGINT) * 1000 + loose_grams END AS available
      FROM ingredient_stock)
SELECT s.stock_id, s.ingredient_name, s.unit, s.available, COALESCE(dem.demand, 0) AS demand,
       greatest(COALESCE(dem.demand, 0) - s.available, 0) AS shortfall
FROM s LEFT JOIN dem ON dem.stock_id = s.stock_id
