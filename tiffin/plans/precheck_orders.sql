-- First failing admission rule of every distinct request judged alone.
WITH r AS (SELECT DISTINCT * FROM order_requests),
n AS (SELECT *, CASE WHEN lower(slot) IN ('breakfast', 'lunch', 'dinner') THEN lower(slot) END AS sn FROM r),
d AS (
  SELECT *, CASE WHEN sn IS NULL THEN NULL
            WHEN hour(requested_at) * 3600 + minute(requested_at) * 60 + second(requested_at)
                 > CASE sn WHEN 'breakfast' THEN 21600 WHEN 'lunch' THEN 36000 ELSE 54000 END
            THEN CAST(requested_at AS DATE) + 1 ELSE CAST(requested_at AS DATE) END AS delivery_date
  FROM n
),
daily AS (
  SELECT o.customer_id, s.delivery_date, SUM(CAST(m.kcal AS BIGINT) * o.portions) AS kcal
  FROM meal_orders o JOIN schedules s ON s.order_id = o.order_id JOIN menus m ON m.menu_id = o.menu_id
  GROUP BY 1, 2
),
conf AS (
  SELECT DISTINCT a.customer_id, m.menu_id
  FROM allergies a JOIN menus m
    ON (m.allergen_category IS NOT NULL AND contains(lower(a.allergy_name), lower(m.allergen_category)))
    OR contains(lower(m.ingredients), lower(a.allergy_name))
),
need AS (SELECT menu_id, stock_id, SUM(CAST(amount AS BIGINT)) AS amount FROM recipes GROUP BY 1, 2),
av AS (SELECT stock_id, CASE WHEN unit = 'pcs' THEN CAST(quantity AS BIGINT)
                             ELSE CAST(quantity AS BIGINT) * 1000 + loose_grams END AS available FROM ingredient_stock),
short AS (
  SELECT r.request_id FROM r JOIN need n ON n.menu_id = r.menu_id JOIN av ON av.stock_id = n.stock_id
  WHERE r.portions IS NOT NULL AND n.amount * r.portions > av.available GROUP BY 1
)
SELECT d.request_id, d.delivery_date,
  CASE WHEN d.sn IS NULL THEN 'BAD_SLOT'
       WHEN m.menu_id IS NULL THEN 'MENU_NOT_FOUND'
       WHEN t.customer_id IS NULL THEN 'NO_TARGET'
       WHEN COALESCE(COALESCE(dl.kcal, 0) + CAST(m.kcal AS BIGINT) * d.portions > t.target_kcal, false) THEN 'CALORIE_CAP'
       WHEN c.status IS NOT NULL AND lower(c.status) <> 'subscribed' THEN 'NOT_SUBSCRIBED'
       WHEN cf.customer_id IS NOT NULL THEN 'ALLERGEN'
       WHEN sh.request_id IS NOT NULL THEN 'OUT_OF_STOCK'
       WHEN d.portions IS NULL THEN 'BAD_PORTIONS'
       WHEN c.customer_id IS NULL THEN 'UNKNOWN_CUSTOMER' END AS reason
FROM d LEFT JOIN menus m ON m.menu_id = d.menu_id
LEFT JOIN targets t ON t.customer_id = d.customer_id
LEFT JOIN customers c ON c.customer_id = d.customer_id
LEFT JOIN daily dl ON dl.customer_id = d.customer_id AND dl.delivery_date = d.delivery_date
LEFT JOIN conf cf ON cf.customer_id = d.customer_id AND cf.menu_id = d.menu_id
LEFT JOIN short sh ON sh.request_id = d.request_id
