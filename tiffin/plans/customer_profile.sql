-- One row per customer with the stored target and the sorted distinct allergy names.
SELECT c.customer_id, c.customer_name, c.age, c.weight_kg, c.height_cm, c.sex, c.status, t.target_kcal,
       COALESCE((SELECT list_sort(list(DISTINCT a.allergy_name)) FROM allergies a WHERE a.customer_id = c.customer_id),
                []::VARCHAR[]) AS allergy_names
FROM customers c LEFT JOIN targets t ON t.customer_id = c.customer_id
