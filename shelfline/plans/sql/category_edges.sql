-- Parent-to-child links between adjacent non-empty path items.
SELECT CAST(t.i AS INTEGER) AS parent_level,
       trim(s.items[t.i], ' ') AS parent_name,
       trim(s.items[t.i + 1], ' ') AS child_name,
       CAST(count(DISTINCT nullif(s.product_id, '')) AS BIGINT) AS products
FROM (SELECT product_id, string_split(category, '|') AS items
      FROM stage_listing_feed WHERE category IS NOT NULL AND category <> '') s,
     range(1, len(s.items)) t(i)
WHERE trim(s.items[t.i], ' ') <> '' AND trim(s.items[t.i + 1], ' ') <> ''
GROUP BY 1, 2, 3
