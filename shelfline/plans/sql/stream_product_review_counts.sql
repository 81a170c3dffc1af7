-- Once every file has landed, each product's count equals the product mart's.
SELECT product_id, review_count FROM mart_product_performance
