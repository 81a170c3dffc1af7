-- Distinct (level, name) path items numbered by level, then name in code point order.
SELECT CAST(row_number() OVER (ORDER BY category_level, category_name) AS BIGINT) AS category_id,
       category_name, category_level
FROM (SELECT DISTINCT category_level, category_name FROM category_items)
