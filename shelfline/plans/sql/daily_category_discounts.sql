-- Daily lines, products and 2-place mean discount per top category.
SELECT feed_date, top_category,
       CAST(count(*) AS BIGINT) AS lines,
       CAST(count(DISTINCT product_id) AS BIGINT) AS products,
       {ROUND_MEAN(discount_percentage, 2)} AS avg_discount_pct
FROM category_lines
GROUP BY 1, 2
