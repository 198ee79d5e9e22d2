-- Orders without exactly one schedule and schedules without exactly one delivery row.
SELECT 'order' AS kind, o.order_id AS id, (SELECT count(*) FROM schedules s WHERE s.order_id = o.order_id) AS n
FROM meal_orders o WHERE (SELECT count(*) FROM schedules s WHERE s.order_id = o.order_id) <> 1
UNION ALL
SELECT 'schedule', s.schedule_id, (SELECT count(*) FROM deliveries d WHERE d.schedule_id = s.schedule_id)
FROM schedules s WHERE (SELECT count(*) FROM deliveries d WHERE d.schedule_id = s.schedule_id) <> 1
