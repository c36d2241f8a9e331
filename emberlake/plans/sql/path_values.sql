-- Every key's name=value segments, last one per name, values decoded once.
WITH s AS (SELECT object_key, unnest(string_split(object_key, '/')) AS seg,
                  generate_subscripts(string_split(object_key, '/'), 1) AS pos FROM lake_objects),
e AS (SELECT object_key, pos, split_part(seg, '=', 1) AS name, substr(seg, strpos(seg, '=') + 1) AS raw
      FROM s WHERE strpos(seg, '=') > 0)
SELECT object_key, name, CASE WHEN raw = '__HIVE_DEFAULT_PARTITION__' THEN NULL ELSE url_decode(raw) END AS value
FROM e QUALIFY ROW_NUMBER() OVER (PARTITION BY object_key, name ORDER BY pos DESC) = 1
