-- Row counts of the four core tables.
SELECT 'dim_product' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM dim_product
UNION ALL SELECT 'dim_category', CAST(count(*) AS BIGINT) FROM dim_category
UNION ALL SELECT 'bridge_product_category', CAST(count(*) AS BIGINT) FROM bridge_product_category
UNION ALL SELECT 'fact_review', CAST(count(*) AS BIGINT) FROM fact_review
