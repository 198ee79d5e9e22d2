-- Customers that satisfy every declared column rule, with canonical sex and status.
SELECT customer_id, customer_name, age, address, weight_kg, height_cm, upper(sex) AS sex, lower(status) AS status
FROM customers
WHERE customer_name IS NOT NULL AND length(customer_name) <= 100 AND age IS NOT NULL AND address IS NOT NULL
  AND length(address) <= 255 AND weight_kg IS NOT NULL AND height_cm IS NOT NULL
  AND upper(sex) IN ('M', 'F') AND lower(status) IN ('subscribed', 'browsing')
