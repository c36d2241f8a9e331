-- Data files of the stored copy from the object listing.
SELECT object_key, CASE WHEN regexp_matches(split_part(object_key, '/', 2), '^\d{4}-\d{2}-\d{2}$') THEN TRY_CAST(split_part(object_key, '/', 2) AS DATE) END AS day, size_bytes
FROM lake_objects
WHERE starts_with(object_key, 'incidents/') AND ends_with(object_key, '.parquet')
  AND NOT regexp_matches(object_key, '(^|/)[_.]')
