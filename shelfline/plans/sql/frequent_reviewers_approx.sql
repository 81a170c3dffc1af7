-- Reviewers with at least a tenth of a percent of the rows that carry a user id (exact counts).
SELECT user_id, CAST(count(*) AS DOUBLE) AS approx_rows
FROM fact_review
WHERE user_id IS NOT NULL
GROUP BY user_id
HAVING count(*) >= 0.001 * (SELECT count(*) FROM fact_review WHERE user_id IS NOT NULL)
