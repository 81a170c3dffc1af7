-- Products and review rows under every category item.
SELECT c.category_id, c.category_level, c.category_name,
       CAST(count(DISTINCT b.product_id) AS BIGINT) AS product_count,
       CAST(coalesce(sum(r.n), 0) AS BIGINT) AS review_count
FROM dim_category c
LEFT JOIN bridge_product_category b ON b.category_id = c.category_id
LEFT JOIN (SELECT product_id, count(*) AS n FROM fact_review GROUP BY product_id) r ON r.product_id = b.product_id
GROUP BY 1, 2, 3
