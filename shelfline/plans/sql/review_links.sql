-- Pairs of products that share a review id (each product is linked to itself).
SELECT DISTINCT a.product_id AS p, b.product_id AS q
FROM (SELECT DISTINCT product_id, review_id FROM fact_review) a
JOIN (SELECT DISTINCT product_id, review_id FROM fact_review) b ON a.review_id = b.review_id
