-- Length, word count and text presence of every review content item.
SELECT review_sk,
       CAST(coalesce(length(review_content_item), 0) AS INTEGER) AS chars,
       CAST(coalesce(len(regexp_extract_all(review_content_item, '[^{WS}]+')), 0) AS INTEGER) AS words,
       (review_content_item IS NOT NULL AND trim(review_content_item, ' ') <> '') AS has_text,
       CAST(coalesce(length(review_content_raw), 0) AS INTEGER) AS raw_chars
FROM fact_review
