-- One row per product id: its line with the highest rating_count (NULL lowest),
-- ties to the smallest source_row_id.
SELECT product_id, product_name, discounted_price, actual_price, discount_percentage,
       discount_amount, rating, rating_count, about_product, img_link, product_link
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY product_id
        ORDER BY rating_count DESC NULLS LAST, source_row_id) AS rn
    FROM stage_listing_feed
    WHERE product_id IS NOT NULL AND product_id <> ''
)
WHERE rn = 1
