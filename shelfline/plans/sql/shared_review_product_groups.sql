-- Products linked, directly or through others, by a shared review id.
SELECT p AS product_id, min(q) AS group_id, CAST(count(DISTINCT q) AS BIGINT) AS group_size
FROM review_reach
GROUP BY p
