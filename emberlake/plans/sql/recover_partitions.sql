-- Each data file's day folder and decoded partition values.
WITH f AS (SELECT object_key FROM lake_objects
           WHERE starts_with(object_key, 'incidents/') AND ends_with(object_key, '.parquet')
             AND NOT regexp_matches(object_key, '(^|/)[_.]')),
s AS (SELECT object_key, unnest(string_split(object_key, '/')) AS seg,
             generate_subscripts(string_split(object_key, '/'), 1) AS pos FROM f),
e AS (SELECT object_key, split_part(seg, '=', 1) AS name, substr(seg, strpos(seg, '=') + 1) AS raw, pos
      FROM s WHERE strpos(seg, '=') > 0
      QUALIFY ROW_NUMBER() OVER (PARTITION BY object_key, split_part(seg, '=', 1) ORDER BY pos DESC) = 1),
v AS (SELECT object_key, name, CASE WHEN raw = '__HIVE_DEFAULT_PARTITION__' THEN NULL ELSE url_decode(raw) END AS value FROM e)
SELECT f.object_key, CASE WHEN regexp_matches(split_part(f.object_key, '/', 2), '^\d{4}-\d{2}-\d{2}$') THEN TRY_CAST(split_part(f.object_key, '/', 2) AS DATE) END AS day,
       (SELECT value FROM v WHERE v.object_key = f.object_key AND name = 'incident_date') AS incident_date,
       (SELECT value FROM v WHERE v.object_key = f.object_key AND name = 'neighborhood_district') AS neighborhood_district,
       (SELECT value FROM v WHERE v.object_key = f.object_key AND name = 'battalion') AS battalion
FROM f
