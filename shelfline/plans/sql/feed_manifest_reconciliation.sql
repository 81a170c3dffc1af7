-- Announced files against landed lines.
SELECT coalesce(m.feed_file, a.feed_file) AS feed_file,
       m.feed_date,
       CAST(m.declared_rows AS BIGINT) AS declared_rows,
       CAST(coalesce(a.n, 0) AS BIGINT) AS actual_rows,
       CAST(CAST(timezone('UTC', m.landed_at) AS DATE) - m.feed_date AS INTEGER) AS late_days,
       CASE WHEN m.feed_file IS NULL THEN 'unannounced'
            WHEN coalesce(a.n, 0) = 0 THEN 'lost'
            WHEN m.declared_rows IS NULL THEN 'undeclared'
            WHEN m.declared_rows <> coalesce(a.n, 0) THEN 'count_mismatch'
            ELSE 'ok' END AS status
FROM feed_manifest m
FULL OUTER JOIN (SELECT feed_file, count(*) AS n FROM listing_feed GROUP BY feed_file) a
  ON a.feed_file = m.feed_file
