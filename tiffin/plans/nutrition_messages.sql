-- Readable nutrition message per customer for 2025-12-01 and the day after.
WITH days AS (SELECT unnest([DATE '2025-12-01', DATE '2025-12-02']) AS report_date),
eaten AS (
  SELECT o.customer_id, s.delivery_date, sum(m.kcal::BIGINT * o.portions) AS kcal
  FROM meal_orders o JOIN schedules s ON s.order_id = o.order_id JOIN menus m ON m.menu_id = o.menu_id GROUP BY 1, 2),
rows AS (
  SELECT c.customer_id, d.report_date, c.customer_name, t.target_kcal, t.customer_id IS NOT NULL AS has_target,
         coalesce(e.kcal, 0) AS kcal, t.target_kcal - coalesce(e.kcal, 0) AS gap
  FROM customers c CROSS JOIN days d LEFT JOIN targets t ON t.customer_id = c.customer_id
  LEFT JOIN eaten e ON e.customer_id = c.customer_id AND e.delivery_date = d.report_date)
SELECT customer_id, report_date, customer_name, target_kcal, CASE WHEN has_target THEN kcal END AS scheduled_kcal,
       CASE WHEN NOT has_target THEN NULL
            WHEN kcal = 0 THEN 'No meals scheduled for ' || strftime(report_date, '%Y-%m-%d')
            WHEN gap > 150 THEN gap || ' kcal below target'
            WHEN gap >= -150 THEN 'Calorie target met'
            ELSE -gap || ' kcal above target' END AS message,
       CASE WHEN NOT has_target THEN 'NO_TARGET' END AS reason
FROM rows
