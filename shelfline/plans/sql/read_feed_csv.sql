-- Landed files read back: each line's file, its position in the file and its raw cells.
SELECT feed_file,
       CAST(row_number() OVER (PARTITION BY feed_file ORDER BY source_row_id) AS INTEGER) AS line_no,
       CASE WHEN product_id IN ({NULL_WORDS}) THEN NULL ELSE product_id END AS product_id,
       CASE WHEN product_name IN ({NULL_WORDS}) THEN NULL ELSE product_name END AS product_name,
       CASE WHEN category IN ({NULL_WORDS}) THEN NULL ELSE category END AS category,
       CASE WHEN discounted_price IN ({NULL_WORDS}) THEN NULL ELSE discounted_price END AS discounted_price,
       CASE WHEN actual_price IN ({NULL_WORDS}) THEN NULL ELSE actual_price END AS actual_price,
       CASE WHEN discount_percentage IN ({NULL_WORDS}) THEN NULL ELSE discount_percentage END AS discount_percentage,
       CASE WHEN rating IN ({NULL_WORDS}) THEN NULL ELSE rating END AS rating,
       CASE WHEN rating_count IN ({NULL_WORDS}) THEN NULL ELSE rating_count END AS rating_count,
       CASE WHEN about_product IN ({NULL_WORDS}) THEN NULL ELSE about_product END AS about_product,
       CASE WHEN user_id IN ({NULL_WORDS}) THEN NULL ELSE user_id END AS user_id,
       CASE WHEN user_name IN ({NULL_WORDS}) THEN NULL ELSE user_name END AS user_name,
       CASE WHEN review_id IN ({NULL_WORDS}) THEN NULL ELSE review_id END AS review_id,
       CASE WHEN review_title IN ({NULL_WORDS}) THEN NULL ELSE review_title END AS review_title,
       CASE WHEN review_content IN ({NULL_WORDS}) THEN NULL ELSE review_content END AS review_content,
       CASE WHEN img_link IN ({NULL_WORDS}) THEN NULL ELSE img_link END AS img_link,
       CASE WHEN product_link IN ({NULL_WORDS}) THEN NULL ELSE product_link END AS product_link
FROM listing_feed
