-- The stored, bucketed review fact holds exactly the review fact's rows.
SELECT * FROM fact_review
