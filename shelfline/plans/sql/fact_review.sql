-- One row per non-blank review id item, aligned by position with the other lists.
SELECT CAST(row_number() OVER (ORDER BY source_row_id, review_ordinal) AS BIGINT) AS review_sk,
       product_id, review_ordinal, review_id, user_id, user_name, review_title,
       review_content_item, review_content_raw
FROM (
    SELECT l.source_row_id, l.product_id, CAST(t.i AS INTEGER) AS review_ordinal,
           nullif(trim(l.ids[t.i], ' '), '') AS review_id,
           nullif(trim(l.users[t.i], ' '), '') AS user_id,
           nullif(trim(l.names[t.i], ' '), '') AS user_name,
           nullif(trim(l.titles[t.i], ' '), '') AS review_title,
           nullif(trim(l.contents[t.i], ' '), '') AS review_content_item,
           l.review_content_raw
    FROM (
        SELECT source_row_id, product_id, review_content AS review_content_raw,
               CASE WHEN review_id IS NULL OR review_id = '' THEN [] ELSE string_split(review_id, ',') END AS ids,
               CASE WHEN user_id IS NULL OR user_id = '' THEN [] ELSE string_split(user_id, ',') END AS users,
               CASE WHEN user_name IS NULL OR user_name = '' THEN [] ELSE string_split(user_name, ',') END AS names,
               CASE WHEN review_title IS NULL OR review_title = '' THEN [] ELSE string_split(review_title, ',') END AS titles,
               CASE WHEN review_content IS NULL OR review_content = '' THEN [] ELSE string_split(review_content, ',') END AS contents
        FROM stage_listing_feed
        WHERE product_id IS NOT NULL AND product_id <> ''
    ) l, range(1, len(l.ids) + 1) t(i)
)
WHERE review_id IS NOT NULL
