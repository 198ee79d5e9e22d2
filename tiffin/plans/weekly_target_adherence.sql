-- Days under, on and over target per customer and Monday-based week.
WITH daily AS (
  SELECT o.customer_id, s.delivery_date, SUM(CAST(m.kcal AS BIGINT) * o.portions) AS kcal
  FROM meal_orders o JOIN schedules s ON s.order_id = o.order_id JOIN menus m ON m.menu_id = o.menu_id
  GROUP BY 1, 2
), h AS (
  SELECT d.customer_id, d.delivery_date, d.kcal,
         CASE WHEN d.kcal = 0 THEN 'NO_INTAKE'
              WHEN t.target_kcal - d.kcal > 150 THEN 'DEFICIT'
              WHEN t.target_kcal - d.kcal >= -150 THEN 'ON_TARGET'
              ELSE 'SURPLUS' END AS status
  FROM daily d JOIN targets t ON t.customer_id = d.customer_id
)
SELECT customer_id, CAST(date_trunc('week', delivery_date) AS DATE) AS week_start,
       count(*) FILTER (WHERE status = 'DEFICIT') AS days_deficit,
       count(*) FILTER (WHERE status = 'ON_TARGET') AS days_on_target,
       count(*) FILTER (WHERE status = 'SURPLUS') AS days_surplus,
       count(*) FILTER (WHERE status = 'NO_INTAKE') AS days_no_intake,
       SUM(kcal) AS scheduled_kcal
FROM h GROUP BY 1, 2
