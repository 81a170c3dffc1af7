-- Each product's chosen line per feed date and whether its prices changed.
SELECT product_id, feed_date, discounted_price, actual_price,
       CASE WHEN row_number() OVER w = 1 THEN false
            ELSE (discounted_price IS DISTINCT FROM lag(discounted_price) OVER w)
              OR (actual_price IS DISTINCT FROM lag(actual_price) OVER w) END AS price_changed
FROM (
    SELECT s.product_id, m.feed_date, s.discounted_price, s.actual_price,
           row_number() OVER (PARTITION BY s.product_id, m.feed_date
                              ORDER BY s.rating_count DESC NULLS LAST, s.source_row_id) AS rn
    FROM stage_listing_feed s JOIN feed_manifest m ON m.feed_file = s.feed_file
    WHERE s.product_id IS NOT NULL AND s.product_id <> ''
)
WHERE rn = 1
WINDOW w AS (PARTITION BY product_id ORDER BY feed_date)
