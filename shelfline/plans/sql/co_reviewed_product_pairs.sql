-- Product pairs sharing at least two reviewers, with the Jaccard overlap of their reviewer sets.
SELECT a.product_id AS product_a, b.product_id AS product_b,
       CAST(count(*) AS BIGINT) AS shared_users,
       count(*) / (max(na.n) + max(nb.n) - count(*)) AS jaccard
FROM (SELECT DISTINCT product_id, user_id FROM fact_review WHERE user_id IS NOT NULL) a
JOIN (SELECT DISTINCT product_id, user_id FROM fact_review WHERE user_id IS NOT NULL) b
  ON a.user_id = b.user_id AND a.product_id < b.product_id
JOIN (SELECT product_id, count(DISTINCT user_id) AS n FROM fact_review WHERE user_id IS NOT NULL GROUP BY 1) na ON na.product_id = a.product_id
JOIN (SELECT product_id, count(DISTINCT user_id) AS n FROM fact_review WHERE user_id IS NOT NULL GROUP BY 1) nb ON nb.product_id = b.product_id
GROUP BY 1, 2
HAVING count(*) >= 2
