-- One-row staging health summary.
SELECT CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) FILTER (WHERE product_id IS NULL OR trim(product_id, ' ') = '') AS BIGINT) AS null_product_id,
       min(rating) AS min_rating,
       max(rating) AS max_rating,
       CAST(count(*) FILTER (WHERE discounted_price > actual_price) AS BIGINT) AS invalid_discount_rows
FROM stage_listing_feed
