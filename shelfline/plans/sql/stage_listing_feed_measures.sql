-- Staging with discount_amount, the difference of the two parsed prices.
SELECT *, actual_price - discounted_price AS discount_amount FROM stage_listing_feed_base
