-- Calorie status of every customer on the report day 2025-12-01.
WITH daily AS (
  SELECT o.customer_id, s.delivery_date, SUM(CAST(m.kcal AS BIGINT) * o.portions) AS kcal
  FROM meal_orders o JOIN schedules s ON s.order_id = o.order_id JOIN menus m ON m.menu_id = o.menu_id
  GROUP BY 1, 2
), j AS (
  SELECT c.customer_id, c.customer_name, t.target_kcal, t.customer_id IS NOT NULL AS has_t,
         COALESCE(d.kcal, 0) AS sched
  FROM customers c
  LEFT JOIN targets t ON t.customer_id = c.customer_id
  LEFT JOIN daily d ON d.customer_id = c.customer_id AND d.delivery_date = DATE '2025-12-01'
)
SELECT customer_id, customer_name, DATE '2025-12-01' AS report_date,
       CASE WHEN has_t THEN target_kcal END AS target_kcal,
       CASE WHEN has_t THEN sched END AS scheduled_kcal,
       CASE WHEN has_t THEN target_kcal - sched END AS gap,
       CASE WHEN NOT has_t THEN NULL
            WHEN sched = 0 THEN 'NO_INTAKE'
            WHEN target_kcal - sched > 150 THEN 'DEFICIT'
            WHEN target_kcal - sched >= -150 THEN 'ON_TARGET'
            ELSE 'SURPLUS' END AS status,
       CASE WHEN NOT has_t THEN 'NO_TARGET' END AS reason
FROM j
