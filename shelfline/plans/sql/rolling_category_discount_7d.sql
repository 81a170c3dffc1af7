-- Seven-day window of lines and 2-place mean discount per top category and date.
SELECT d.top_category, d.feed_date,
       CAST(count(*) AS BIGINT) AS window_lines,
       {ROUND_MEAN(l.discount_percentage, 2)} AS avg_discount_pct_7d
FROM (SELECT DISTINCT top_category, feed_date FROM category_lines) d
JOIN category_lines l
  ON l.top_category = d.top_category
 AND l.feed_date BETWEEN d.feed_date - INTERVAL 6 DAY AND d.feed_date
GROUP BY 1, 2
