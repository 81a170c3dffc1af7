-- Every product with review count and 4-place text coverage (0 without reviews).
SELECT p.product_id, p.product_name, p.discounted_price, p.actual_price, p.discount_percentage,
       p.discount_amount, p.rating, p.rating_count,
       CAST(coalesce(f.n, 0) AS BIGINT) AS review_count,
       coalesce({ROUND_RATIO(f.t, f.n, 4)}, 0.0) AS review_text_coverage_ratio
FROM dim_product p
LEFT JOIN (
    SELECT product_id, count(*) AS n,
           count(*) FILTER (WHERE review_content_item IS NOT NULL AND trim(review_content_item, ' ') <> '') AS t
    FROM fact_review GROUP BY product_id
) f ON f.product_id = p.product_id
