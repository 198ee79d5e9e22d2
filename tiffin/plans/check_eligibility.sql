-- Subscription and target rule per distinct request.
WITH r AS (SELECT DISTINCT * FROM order_requests)
SELECT r.request_id,
       CASE WHEN c.status IS NOT NULL AND lower(c.status) <> 'subscribed' THEN 'NOT_SUBSCRIBED'
            WHEN t.customer_id IS NULL THEN 'NO_TARGET' END AS reason
FROM r LEFT JOIN customers c ON c.customer_id = r.customer_id LEFT JOIN targets t ON t.customer_id = r.customer_id
