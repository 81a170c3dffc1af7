-- The twenty products with the most review rows and their 2-place text share.
SELECT f.product_id, p.product_name, CAST(f.n AS BIGINT) AS review_count,
       {ROUND_RATIO(f.t, f.n, 2)} AS has_review_text_ratio
FROM (
    SELECT product_id, count(*) AS n,
           count(*) FILTER (WHERE review_content_item IS NOT NULL AND trim(review_content_item, ' ') <> '') AS t
    FROM fact_review GROUP BY product_id
) f JOIN dim_product p ON p.product_id = f.product_id
ORDER BY review_count DESC, f.product_id
LIMIT 20
