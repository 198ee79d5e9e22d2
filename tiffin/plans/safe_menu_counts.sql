-- Safe and unsafe dishes per customer.
WITH c AS (
  SELECT DISTINCT a.customer_id, m.menu_id
  FROM allergies a JOIN menus m
    ON (m.allergen_category IS NOT NULL AND contains(lower(a.allergy_name), lower(m.allergen_category)))
    OR contains(lower(m.ingredients), lower(a.allergy_name))
), u AS (SELECT customer_id, count(*) AS n FROM c GROUP BY 1)
SELECT cu.customer_id, (SELECT count(*) FROM menus) - COALESCE(u.n, 0) AS safe_menus, COALESCE(u.n, 0) AS unsafe_menus
FROM customers cu LEFT JOIN u ON u.customer_id = cu.customer_id
