-- Files, lines, late lines and last landing per feed date written in the file path.
SELECT CAST(regexp_extract(feed_file, 'feed_date=(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS feed_date,
       CAST(count(DISTINCT feed_file) AS BIGINT) AS files,
       CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE CAST(timezone('UTC', landed_at) AS DATE)
                                   > CAST(regexp_extract(feed_file, 'feed_date=(\d{4}-\d{2}-\d{2})', 1) AS DATE)) AS BIGINT) AS late_lines,
       max(landed_at) AS last_landed_at
FROM listing_feed
GROUP BY 1
