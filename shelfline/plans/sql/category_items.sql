-- Every non-empty item of every category path with its 1-based level.
SELECT s.source_row_id, s.product_id, CAST(t.i AS INTEGER) AS category_level,
       trim(s.items[t.i], ' ') AS category_name
FROM (SELECT source_row_id, product_id, string_split(category, '|') AS items
      FROM stage_listing_feed WHERE category IS NOT NULL AND category <> '') s,
     range(1, len(s.items) + 1) t(i)
WHERE trim(s.items[t.i], ' ') <> ''
