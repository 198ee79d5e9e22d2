-- Deliveries per courier and delivery date by status.
SELECT d.courier_id, s.delivery_date, count(*) AS total,
       count(*) FILTER (WHERE lower(d.delivery_status) = 'delivered') AS delivered,
       count(*) FILTER (WHERE lower(d.delivery_status) = 'in_transit') AS in_transit,
       count(*) - count(*) FILTER (WHERE lower(d.delivery_status) = 'delivered')
                - count(*) FILTER (WHERE lower(d.delivery_status) = 'in_transit') AS other
FROM deliveries d JOIN schedules s ON s.schedule_id = d.schedule_id
GROUP BY 1, 2
