-- The deliveries table after all accepted confirmations.
WITH st AS (
  SELECT d.schedule_id, bool_or(lower(d.delivery_status) = 'delivered') AS delivered,
         (SELECT max(s.delivery_date) FROM schedules s WHERE s.schedule_id = d.schedule_id) AS delivery_date
  FROM deliveries d WHERE d.schedule_id IN (SELECT schedule_id FROM schedules) GROUP BY 1
), ok AS (
  SELECT DISTINCT q.schedule_id FROM confirm_requests q JOIN st ON st.schedule_id = q.schedule_id
  WHERE st.delivery_date <= CAST(q.confirmed_at AS DATE) AND NOT st.delivered
)
SELECT d.delivery_id, d.schedule_id, d.courier_id,
       CASE WHEN d.schedule_id IN (SELECT schedule_id FROM ok) THEN 'delivered' ELSE d.delivery_status END AS delivery_status,
       d.order_status
FROM deliveries d
