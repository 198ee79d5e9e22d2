-- Distinct valid order requests with lower-case slot.
SELECT DISTINCT request_id, requested_at, customer_id, menu_id, lower(slot) AS slot, portions
FROM order_requests
WHERE lower(slot) IN ('breakfast', 'lunch', 'dinner') AND portions IS NOT NULL
