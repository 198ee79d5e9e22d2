-- Calorie cap rule per distinct request judged alone against the history.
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
j AS (
  SELECT d.request_id, d.delivery_date, d.sn, m.menu_id IS NOT NULL AS known, t.customer_id IS NOT NULL AS has_t,
         t.target_kcal, COALESCE(dl.kcal, 0) AS sched, CAST(m.kcal AS BIGINT) * d.portions AS okcal
  FROM d LEFT JOIN menus m ON m.menu_id = d.menu_id
  LEFT JOIN targets t ON t.customer_id = d.customer_id
  LEFT JOIN daily dl ON dl.customer_id = d.customer_id AND dl.delivery_date = d.delivery_date
)
SELECT request_id, delivery_date,
       CASE WHEN sn IS NOT NULL AND known THEN sched END AS scheduled_kcal,
       CASE WHEN sn IS NOT NULL AND known THEN okcal END AS order_kcal,
       target_kcal,
       CASE WHEN sn IS NULL THEN 'BAD_SLOT' WHEN NOT known THEN 'MENU_NOT_FOUND' WHEN NOT has_t THEN 'NO_TARGET'
            WHEN COALESCE(sched + okcal > target_kcal, false) THEN 'CALORIE_CAP' END AS reason
FROM j
