-- Allergies recorded twice or more per customer, ignoring case and surrounding white space.
SELECT customer_id, lower(regexp_replace(allergy_name, '^\s+|\s+$', '', 'g')) AS allergy_key,
       count(*) AS n, list_sort(list(allergy_id)) AS allergy_ids
FROM allergies GROUP BY 1, 2 HAVING count(*) >= 2
