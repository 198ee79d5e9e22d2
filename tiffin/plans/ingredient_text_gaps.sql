-- Recipe lines whose ingredient is missing from the dish's ingredient text.
SELECT r.recipe_id, r.menu_id, r.stock_id, s.ingredient_name
FROM recipes r JOIN menus m ON m.menu_id = r.menu_id JOIN ingredient_stock s ON s.stock_id = r.stock_id
WHERE NOT contains(lower(m.ingredients), lower(s.ingredient_name))
