-- Delivery date of every distinct request from its slot cutoff.
WITH r AS (SELECT DISTINCT * FROM order_requests),
n AS (SELECT *, CASE WHEN lower(slot) IN ('breakfast', 'lunch', 'dinner') THEN lower(slot) END AS sn FROM r)
SELECT request_id, sn AS slot_norm,
       CASE WHEN sn IS NULL THEN NULL
            WHEN hour(requested_at) * 3600 + minute(requested_at) * 60 + second(requested_at)
                 > CASE sn WHEN 'breakfast' THEN 21600 WHEN 'lunch' THEN 36000 ELSE 54000 END
            THEN CAST(requested_at AS DATE) + 1 ELSE CAST(requested_at AS DATE) END AS delivery_date,
       CASE WHEN sn IS NULL THEN 'BAD_SLOT' END AS reason
FROM n
