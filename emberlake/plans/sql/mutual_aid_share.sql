-- Per year: rows, rows with mutual aid, and their share.
SELECT year, rows, aid_rows, aid_rows / rows AS share FROM (
  SELECT CAST(year(incident_day) AS INTEGER) AS year, COUNT(*) AS rows,
         COUNT(*) FILTER (WHERE mutual_aid IS NOT NULL
                          AND regexp_replace(mutual_aid, '^\s+|\s+$', '', 'g') <> ''
                          AND lower(regexp_replace(mutual_aid, '^\s+|\s+$', '', 'g')) <> 'none') AS aid_rows
  FROM lake_incidents GROUP BY 1)
