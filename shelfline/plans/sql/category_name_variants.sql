-- Names at one level that differ only in letter case or white space.
SELECT category_level, lower(regexp_replace(category_name, '[{WS}]', '', 'g')) AS normal_form,
       CAST(count(*) AS BIGINT) AS variants, list_sort(list(category_name)) AS names
FROM dim_category
GROUP BY 1, 2
HAVING count(*) >= 2
