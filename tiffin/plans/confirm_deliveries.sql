-- Delivery confirmations served in (confirmed_at, request_id) order.
WITH st AS (
  SELECT d.schedule_id, count(*) AS rows, bool_or(lower(d.delivery_status) = 'delivered') AS delivered,
         (SELECT max(s.delivery_date) FROM schedules s WHERE s.schedule_id = d.schedule_id) AS delivery_date
  FROM deliveries d WHERE d.schedule_id IN (SELECT schedule_id FROM schedules) GROUP BY 1
), r AS (
  SELECT q.request_id, q.confirmed_at, q.schedule_id, st.rows, st.delivered, st.delivery_date,
         st.rows IS NOT NULL AND st.delivery_date <= CAST(q.confirmed_at AS DATE) AND NOT st.delivered AS cand
  FROM confirm_requests q LEFT JOIN st ON st.schedule_id = q.schedule_id
), w AS (
  SELECT schedule_id, arg_min(request_id, (confirmed_at, request_id)) AS winner FROM r WHERE cand GROUP BY 1
)
SELECT r.request_id, r.schedule_id,
       CASE WHEN r.rows IS NULL THEN 'SCHEDULE_NOT_FOUND'
            WHEN r.delivery_date > CAST(r.confirmed_at AS DATE) THEN 'FUTURE_DELIVERY'
            WHEN w.winner IS NULL OR w.winner <> r.request_id THEN 'ALREADY_DELIVERED' END AS reason
FROM r LEFT JOIN w ON w.schedule_id = r.schedule_id
