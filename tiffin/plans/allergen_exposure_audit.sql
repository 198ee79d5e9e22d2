-- Past orders of dishes that conflict with an allergy on record, with the number of conflicting allergy rows.
WITH c AS (
  SELECT a.customer_id, m.menu_id, count(*) AS n
  FROM allergies a JOIN menus m
    ON (m.allergen_category IS NOT NULL AND contains(lower(a.allergy_name), lower(m.allergen_category)))
    OR contains(lower(m.ingredients), lower(a.allergy_name))
  GROUP BY 1, 2
)
SELECT o.order_id, o.customer_id, o.menu_id, o.ordered_at, c.n AS matched_allergies
FROM meal_orders o JOIN c ON c.customer_id = o.customer_id AND c.menu_id = o.menu_id
