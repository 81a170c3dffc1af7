-- Staged lines breaking at least one staging rule, with each rule's flag.
SELECT * FROM (
    SELECT source_row_id, feed_file,
           (product_id IS NULL OR product_id = '') AS blank_product_id,
           coalesce(rating < 0 OR rating > 5, false) AS rating_out_of_range,
           coalesce(discounted_price < 0, false) OR coalesce(actual_price < 0, false) AS negative_price,
           coalesce(discounted_price > actual_price, false) AS discounted_above_actual
    FROM stage_listing_feed
)
WHERE blank_product_id OR rating_out_of_range OR negative_price OR discounted_above_actual
