-- Customers each dish is unsafe for.
WITH c AS (
  SELECT DISTINCT a.customer_id, m.menu_id
  FROM allergies a JOIN menus m
    ON (m.allergen_category IS NOT NULL AND contains(lower(a.allergy_name), lower(m.allergen_category)))
    OR contains(lower(m.ingredients), lower(a.allergy_name))
)
SELECT m.menu_id, m.menu_name, m.allergen_category,
       (SELECT count(*) FROM c WHERE c.menu_id = m.menu_id) AS unsafe_customers
FROM menus m
