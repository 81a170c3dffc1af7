-- Per raw feed column: nulls, null words, blank and padded cells, longest cell, distinct values.
SELECT column_name,
       CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) FILTER (WHERE value IS NULL) AS BIGINT) AS null_cells,
       CAST(count(*) FILTER (WHERE value IN ({NULL_WORDS})) AS BIGINT) AS null_word_cells,
       CAST(count(*) FILTER (WHERE value NOT IN ({NULL_WORDS}) AND regexp_full_match(value, '[{WS}]+')) AS BIGINT) AS blank_cells,
       CAST(count(*) FILTER (WHERE value NOT IN ({NULL_WORDS}) AND NOT regexp_full_match(value, '[{WS}]+')
                              AND regexp_matches(value, '^[{WS}]|[{WS}]$')) AS BIGINT) AS padded_cells,
       CAST(max(length(value)) AS INTEGER) AS max_length,
       CAST(count(DISTINCT value) AS BIGINT) AS distinct_values
FROM listing_feed
UNPIVOT INCLUDE NULLS (
    value FOR column_name IN (
        product_id, product_name, category, discounted_price, actual_price, discount_percentage,
        rating, rating_count, about_product, user_id, user_name, review_id, review_title,
        review_content, img_link, product_link
    )
)
GROUP BY column_name
