-- Lines with a product and a non-empty first path item, with their feed date.
SELECT m.feed_date, trim(string_split(s.category, '|')[1], ' ') AS top_category,
       s.product_id, s.discount_percentage
FROM stage_listing_feed s JOIN feed_manifest m ON m.feed_file = s.feed_file
WHERE s.product_id IS NOT NULL AND s.product_id <> ''
  AND s.category IS NOT NULL AND s.category <> ''
  AND trim(string_split(s.category, '|')[1], ' ') <> ''
