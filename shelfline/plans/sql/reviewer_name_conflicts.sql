-- Reviewer ids carried under two or more distinct names.
SELECT user_id, CAST(count(DISTINCT user_name) AS BIGINT) AS name_count,
       list_sort(list_distinct(list(user_name))) AS names
FROM fact_review
WHERE user_id IS NOT NULL AND user_name IS NOT NULL
GROUP BY user_id
HAVING count(DISTINCT user_name) >= 2
