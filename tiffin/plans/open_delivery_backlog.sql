-- Open deliveries dated before the report day 2025-12-01.
SELECT d.delivery_id, d.schedule_id, d.courier_id, c.courier_name, s.delivery_date,
       CAST(DATE '2025-12-01' - s.delivery_date AS INTEGER) AS days_overdue
FROM deliveries d JOIN schedules s ON s.schedule_id = d.schedule_id
LEFT JOIN couriers c ON c.courier_id = d.courier_id
WHERE lower(d.delivery_status) = 'in_transit' AND s.delivery_date < DATE '2025-12-01'
