-- How each product was relisted.
SELECT product_id,
       CAST(count(*) AS BIGINT) AS lines,
       CAST(count(DISTINCT feed_file) AS BIGINT) AS files,
       CAST(count(DISTINCT product_name) AS BIGINT) AS distinct_names,
       CAST(count(DISTINCT category) AS BIGINT) AS distinct_paths,
       min(landed_at) AS first_landed_at,
       max(landed_at) AS last_landed_at,
       min(discounted_price) AS min_discounted_price,
       max(discounted_price) AS max_discounted_price
FROM stage_listing_feed
WHERE product_id IS NOT NULL AND product_id <> ''
GROUP BY product_id
