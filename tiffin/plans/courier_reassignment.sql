-- Open deliveries beyond the first of a courier day, each with the next courier free on its date.
WITH open_rows AS (
  SELECT d.delivery_id, s.delivery_date, d.courier_id,
         row_number() OVER (PARTITION BY s.delivery_date, d.courier_id ORDER BY d.delivery_id) AS nth
  FROM deliveries d JOIN schedules s ON s.schedule_id = d.schedule_id
  WHERE lower(d.delivery_status) = 'in_transit'),
moves AS (
  SELECT *, row_number() OVER (PARTITION BY delivery_date ORDER BY delivery_id) AS n FROM open_rows WHERE nth > 1),
free AS (
  SELECT t.delivery_date, c.courier_id, row_number() OVER (PARTITION BY t.delivery_date ORDER BY c.courier_id) AS n
  FROM (SELECT DISTINCT delivery_date FROM moves) t CROSS JOIN (SELECT DISTINCT courier_id FROM couriers) c
  WHERE NOT EXISTS (SELECT 1 FROM open_rows o WHERE o.delivery_date = t.delivery_date AND o.courier_id = c.courier_id))
SELECT m.delivery_id, m.delivery_date, m.courier_id, f.courier_id AS new_courier_id,
       CASE WHEN f.courier_id IS NULL THEN 'NO_COURIER' END AS reason
FROM moves m LEFT JOIN free f ON f.delivery_date = m.delivery_date AND f.n = m.n
