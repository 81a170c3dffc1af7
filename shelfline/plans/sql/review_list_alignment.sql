-- Staged lines whose five review lists differ in item count.
SELECT * FROM (
    SELECT source_row_id, product_id,
           CAST(CASE WHEN review_id IS NULL OR review_id = '' THEN 0 ELSE len(string_split(review_id, ',')) END AS INTEGER) AS review_ids,
           CAST(CASE WHEN user_id IS NULL OR user_id = '' THEN 0 ELSE len(string_split(user_id, ',')) END AS INTEGER) AS user_ids,
           CAST(CASE WHEN user_name IS NULL OR user_name = '' THEN 0 ELSE len(string_split(user_name, ',')) END AS INTEGER) AS user_names,
           CAST(CASE WHEN review_title IS NULL OR review_title = '' THEN 0 ELSE len(string_split(review_title, ',')) END AS INTEGER) AS review_titles,
           CAST(CASE WHEN review_content IS NULL OR review_content = '' THEN 0 ELSE len(string_split(review_content, ',')) END AS INTEGER) AS review_contents
    FROM stage_listing_feed
)
WHERE NOT (review_ids = user_ids AND review_ids = user_names AND review_ids = review_titles AND review_ids = review_contents)
