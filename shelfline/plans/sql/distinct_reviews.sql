-- One row per distinct review id.
SELECT review_id,
       CAST(count(*) AS BIGINT) AS fact_rows,
       CAST(count(DISTINCT product_id) AS BIGINT) AS products,
       min(review_sk) AS first_review_sk,
       arg_min_null(user_id, review_sk) AS user_id
FROM fact_review
GROUP BY review_id
