-- Rows breaking each of the four staging rules.
SELECT 'null_or_blank_product_id' AS check_name,
       CAST(count(*) FILTER (WHERE product_id IS NULL OR product_id = '') AS BIGINT) AS violation_count
FROM stage_listing_feed
UNION ALL
SELECT 'rating_out_of_range', CAST(count(*) FILTER (WHERE rating < 0 OR rating > 5) AS BIGINT) FROM stage_listing_feed
UNION ALL
SELECT 'negative_price', CAST(count(*) FILTER (WHERE discounted_price < 0 OR actual_price < 0) AS BIGINT) FROM stage_listing_feed
UNION ALL
SELECT 'discounted_above_actual', CAST(count(*) FILTER (WHERE discounted_price > actual_price) AS BIGINT) FROM stage_listing_feed
