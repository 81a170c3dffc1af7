-- Staging as read back from its CSV copy: empty text becomes NULL.
SELECT source_row_id, feed_file, landed_at,
       nullif(product_id, '') AS product_id, nullif(product_name, '') AS product_name,
       nullif(category, '') AS category, discounted_price, actual_price, discount_percentage,
       rating, rating_count, nullif(about_product, '') AS about_product,
       nullif(user_id, '') AS user_id, nullif(user_name, '') AS user_name,
       nullif(review_id, '') AS review_id, nullif(review_title, '') AS review_title,
       nullif(review_content, '') AS review_content, nullif(img_link, '') AS img_link,
       nullif(product_link, '') AS product_link, discount_amount
FROM stage_listing_feed
