-- Distinct (customer, dish) pairs where an allergy hits the dish's category or ingredient text.
SELECT DISTINCT a.customer_id, m.menu_id
FROM allergies a JOIN menus m
  ON (m.allergen_category IS NOT NULL AND contains(lower(a.allergy_name), lower(m.allergen_category)))
  OR contains(lower(m.ingredients), lower(a.allergy_name))
