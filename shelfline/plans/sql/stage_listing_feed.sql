-- Staging lines from listing_feed: null words to NULL, Unicode white space
-- trimmed from text columns, measures parsed. {NULL_WORDS} is the quoted list
-- of null words and {WS} the white space class; both are filled in from
-- shelfline.functions.text.
SELECT
    source_row_id,
    feed_file,
    landed_at,
    trim(CASE WHEN product_id IN ({NULL_WORDS}) THEN NULL ELSE product_id END, {WS_CHARS}) AS product_id,
    trim(CASE WHEN product_name IN ({NULL_WORDS}) THEN NULL ELSE product_name END, {WS_CHARS}) AS product_name,
    trim(CASE WHEN category IN ({NULL_WORDS}) THEN NULL ELSE category END, {WS_CHARS}) AS category,
    CASE WHEN regexp_full_match(regexp_replace(CASE WHEN discounted_price IN ({NULL_WORDS}) THEN NULL ELSE discounted_price END, '[^0-9.]', '', 'g'), '[0-9]+\.?[0-9]*|\.[0-9]+')
         THEN CAST(regexp_replace(discounted_price, '[^0-9.]', '', 'g') AS DOUBLE) END AS discounted_price,
    CASE WHEN regexp_full_match(regexp_replace(CASE WHEN actual_price IN ({NULL_WORDS}) THEN NULL ELSE actual_price END, '[^0-9.]', '', 'g'), '[0-9]+\.?[0-9]*|\.[0-9]+')
         THEN CAST(regexp_replace(actual_price, '[^0-9.]', '', 'g') AS DOUBLE) END AS actual_price,
    CASE WHEN regexp_full_match(regexp_replace(CASE WHEN discount_percentage IN ({NULL_WORDS}) THEN NULL ELSE discount_percentage END, '[^0-9.]', '', 'g'), '[0-9]+\.?[0-9]*|\.[0-9]+')
         THEN CAST(regexp_replace(discount_percentage, '[^0-9.]', '', 'g') AS DOUBLE) END AS discount_percentage,
    CASE WHEN rating NOT IN ({NULL_WORDS})
          AND regexp_full_match(rating, '[{WS}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[{WS}]*')
         THEN CAST(trim(rating, {WS_CHARS}) AS DOUBLE) END AS rating,
    CASE WHEN regexp_replace(CASE WHEN rating_count IN ({NULL_WORDS}) THEN NULL ELSE rating_count END, '[^0-9]', '', 'g') <> ''
         THEN TRY_CAST(regexp_replace(rating_count, '[^0-9]', '', 'g') AS BIGINT) END AS rating_count,
    trim(CASE WHEN about_product IN ({NULL_WORDS}) THEN NULL ELSE about_product END, {WS_CHARS}) AS about_product,
    trim(CASE WHEN user_id IN ({NULL_WORDS}) THEN NULL ELSE user_id END, {WS_CHARS}) AS user_id,
    trim(CASE WHEN user_name IN ({NULL_WORDS}) THEN NULL ELSE user_name END, {WS_CHARS}) AS user_name,
    trim(CASE WHEN review_id IN ({NULL_WORDS}) THEN NULL ELSE review_id END, {WS_CHARS}) AS review_id,
    trim(CASE WHEN review_title IN ({NULL_WORDS}) THEN NULL ELSE review_title END, {WS_CHARS}) AS review_title,
    trim(CASE WHEN review_content IN ({NULL_WORDS}) THEN NULL ELSE review_content END, {WS_CHARS}) AS review_content,
    trim(CASE WHEN img_link IN ({NULL_WORDS}) THEN NULL ELSE img_link END, {WS_CHARS}) AS img_link,
    trim(CASE WHEN product_link IN ({NULL_WORDS}) THEN NULL ELSE product_link END, {WS_CHARS}) AS product_link
FROM listing_feed
