-- What each open delivery carries and where.
SELECT d.delivery_id, d.courier_id, k.courier_name, s.delivery_date, s.customer_id, c.customer_name, c.address,
       s.menu_id, m.menu_name, o.slot, o.portions
FROM deliveries d JOIN schedules s ON s.schedule_id = d.schedule_id
LEFT JOIN meal_orders o ON o.order_id = s.order_id
LEFT JOIN customers c ON c.customer_id = s.customer_id
LEFT JOIN menus m ON m.menu_id = s.menu_id
LEFT JOIN couriers k ON k.courier_id = d.courier_id
WHERE lower(d.delivery_status) = 'in_transit'
