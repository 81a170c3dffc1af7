-- Groups of lines equal in all sixteen raw columns (NULLs equal).
SELECT min(source_row_id) AS first_source_row_id,
       CAST(count(*) AS BIGINT) AS copies,
       CAST(count(DISTINCT feed_file) AS BIGINT) AS files,
       product_id
FROM listing_feed
GROUP BY product_id, product_name, category, discounted_price, actual_price, discount_percentage,
         rating, rating_count, about_product, user_id, user_name, review_id, review_title,
         review_content, img_link, product_link
HAVING count(*) > 1
