-- Products whose discount percentage disagrees with their prices by over one point.
SELECT product_id, discount_percentage,
       100.0 * (1.0 - discounted_price / actual_price) AS implied_pct,
       100.0 * (1.0 - discounted_price / actual_price) - discount_percentage AS gap
FROM dim_product
WHERE discounted_price IS NOT NULL AND actual_price IS NOT NULL AND discount_percentage IS NOT NULL
  AND actual_price > 0
  AND abs(100.0 * (1.0 - discounted_price / actual_price) - discount_percentage) > 1
