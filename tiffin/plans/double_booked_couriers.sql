-- Courier days with two or more open deliveries.
SELECT d.courier_id, s.delivery_date, count(*) AS open_deliveries
FROM deliveries d JOIN schedules s ON s.schedule_id = d.schedule_id
WHERE lower(d.delivery_status) = 'in_transit'
GROUP BY 1, 2 HAVING count(*) >= 2
