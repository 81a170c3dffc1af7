-- Distinct (product, category id) links over all listed paths.
SELECT DISTINCT i.product_id, c.category_id
FROM category_items i
JOIN dim_category c ON c.category_level = i.category_level AND c.category_name = i.category_name
WHERE i.product_id IS NOT NULL AND i.product_id <> ''
