-- Per day folder: data files, bytes, commit marker and temporary output.
WITH o AS (
  SELECT object_key, size_bytes, CASE WHEN regexp_matches(split_part(object_key, '/', 2), '^\d{4}-\d{2}-\d{2}$') THEN TRY_CAST(split_part(object_key, '/', 2) AS DATE) END AS day,
         ends_with(object_key, '.parquet') AND NOT regexp_matches(object_key, '(^|/)[_.]') AS data,
         object_key = 'incidents/' || split_part(object_key, '/', 2) || '/_SUCCESS' AS marker,
         regexp_matches(object_key, '(^|/)_temporary(/|$)') AS temporary
  FROM lake_objects WHERE starts_with(object_key, 'incidents/'))
SELECT day, COUNT(*) FILTER (WHERE data) AS data_files,
       CAST(COALESCE(SUM(size_bytes) FILTER (WHERE data), 0) AS BIGINT) AS data_bytes,
       bool_or(marker) AS has_success, COUNT(*) FILTER (WHERE temporary) AS temporary_files,
       bool_or(marker) AND COUNT(*) FILTER (WHERE temporary) = 0 AS committed
FROM o WHERE day IS NOT NULL GROUP BY day
