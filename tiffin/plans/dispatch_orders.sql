-- The n-th valid request of a delivery date gets the n-th free courier of that date.
WITH r AS (SELECT DISTINCT * FROM order_requests),
n AS (SELECT *, CASE WHEN lower(slot) IN ('breakfast', 'lunch', 'dinner') THEN lower(slot) END AS sn FROM r),
d AS (
  SELECT *, CASE WHEN hour(requested_at) * 3600 + minute(requested_at) * 60 + second(requested_at)
                 > CASE sn WHEN 'breakfast' THEN 21600 WHEN 'lunch' THEN 36000 ELSE 54000 END
            THEN CAST(requested_at AS DATE) + 1 ELSE CAST(requested_at AS DATE) END AS delivery_date
  FROM n WHERE sn IS NOT NULL AND menu_id IN (SELECT menu_id FROM menus)
),
busy AS (
  SELECT DISTINCT s.delivery_date, dl.courier_id FROM deliveries dl JOIN schedules s ON s.schedule_id = dl.schedule_id
  WHERE lower(dl.delivery_status) = 'in_transit'
),
f AS (
  SELECT dt.delivery_date, c.courier_id,
         row_number() OVER (PARTITION BY dt.delivery_date ORDER BY c.courier_id) AS rk
  FROM (SELECT DISTINCT delivery_date FROM d) dt, (SELECT DISTINCT courier_id FROM couriers) c
  WHERE NOT EXISTS (SELECT 1 FROM busy b WHERE b.delivery_date = dt.delivery_date AND b.courier_id = c.courier_id)
),
q AS (SELECT request_id, delivery_date,
             row_number() OVER (PARTITION BY delivery_date ORDER BY requested_at, request_id) AS rk FROM d)
SELECT q.request_id, q.delivery_date, f.courier_id, CASE WHEN f.courier_id IS NULL THEN 'NO_COURIER' END AS reason
FROM q LEFT JOIN f ON f.delivery_date = q.delivery_date AND f.rk = q.rk
