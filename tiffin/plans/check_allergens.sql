-- Allergen rule per distinct request, counting distinct conflicting allergy rows.
WITH r AS (SELECT DISTINCT * FROM order_requests),
a AS (SELECT DISTINCT * FROM allergies),
c AS (
  SELECT a.customer_id, m.menu_id, count(*) AS n
  FROM a JOIN menus m
    ON (m.allergen_category IS NOT NULL AND contains(lower(a.allergy_name), lower(m.allergen_category)))
    OR contains(lower(m.ingredients), lower(a.allergy_name))
  GROUP BY 1, 2
)
SELECT r.request_id, COALESCE(c.n, 0) AS conflicts, CASE WHEN c.n > 0 THEN 'ALLERGEN' END AS reason
FROM r LEFT JOIN c ON c.customer_id = r.customer_id AND c.menu_id = r.menu_id
