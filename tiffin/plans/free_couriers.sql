-- Couriers without an open delivery on each requested delivery date, ranked by id.
WITH r AS (SELECT DISTINCT * FROM order_requests),
n AS (SELECT *, CASE WHEN lower(slot) IN ('breakfast', 'lunch', 'dinner') THEN lower(slot) END AS sn FROM r),
dates AS (
  SELECT DISTINCT CASE WHEN hour(requested_at) * 3600 + minute(requested_at) * 60 + second(requested_at)
                 > CASE sn WHEN 'breakfast' THEN 21600 WHEN 'lunch' THEN 36000 ELSE 54000 END
            THEN CAST(requested_at AS DATE) + 1 ELSE CAST(requested_at AS DATE) END AS delivery_date
  FROM n WHERE sn IS NOT NULL
),
busy AS (
  SELECT DISTINCT s.delivery_date, d.courier_id FROM deliveries d JOIN schedules s ON s.schedule_id = d.schedule_id
  WHERE lower(d.delivery_status) = 'in_transit'
),
f AS (
  SELECT dt.delivery_date, c.courier_id FROM dates dt, (SELECT DISTINCT courier_id FROM couriers) c
  WHERE NOT EXISTS (SELECT 1 FROM busy b WHERE b.delivery_date = dt.delivery_date AND b.courier_id = c.courier_id)
)
SELECT delivery_date, courier_id, CAST(row_number() OVER (PARTITION BY delivery_date ORDER BY courier_id) AS INTEGER) AS rank
FROM f
