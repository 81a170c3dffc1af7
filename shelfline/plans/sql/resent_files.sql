-- Files whose lines repeat, as a multiset, a file that landed earlier.
WITH lines AS (
    SELECT feed_file, landed_at,
           md5(concat_ws(chr(31), {CELLS})) AS digest
    FROM listing_feed
),
files AS (
    SELECT feed_file, min(landed_at) AS first_landed, max(landed_at) AS last_landed,
           count(*) AS n, list_sort(list(digest)) AS content
    FROM lines GROUP BY feed_file
)
SELECT b.feed_file, arg_min(a.feed_file, (a.first_landed, a.feed_file)) AS original_file,
       CAST(max(b.n) AS BIGINT) AS lines
FROM files b JOIN files a
  ON a.feed_file <> b.feed_file AND a.last_landed < b.first_landed AND a.n = b.n AND a.content = b.content
GROUP BY b.feed_file
