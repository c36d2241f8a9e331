-- Leaf folders holding at least two data files.
SELECT regexp_extract(object_key, '^(.*)/[^/]*$', 1) AS folder, COUNT(*) AS files, CAST(SUM(size_bytes) AS BIGINT) AS bytes
FROM lake_objects
WHERE starts_with(object_key, 'incidents/') AND ends_with(object_key, '.parquet')
  AND NOT regexp_matches(object_key, '(^|/)[_.]')
GROUP BY 1 HAVING COUNT(*) >= 2
