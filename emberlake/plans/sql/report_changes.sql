-- Per month, district and battalion: ids that a sync adds, removes or moves.
WITH b AS (SELECT DISTINCT id, date_trunc('month', incident_day)::DATE AS m, nullif(neighborhood_district, '') AS d, nullif(battalion, '') AS x
           FROM lake_incidents),
a AS (SELECT DISTINCT id, date_trunc('month', TRY_CAST(left(incident_date, 10) AS DATE))::DATE AS m, nullif(neighborhood_district, '') AS d,
             nullif(battalion, '') AS x
      FROM incident_rows WHERE regexp_matches(left(incident_date, 10), '^\d{4}-\d{2}-\d{2}$') AND TRY_CAST(left(incident_date, 10) AS DATE) IS NOT NULL),
g AS (SELECT COALESCE(b.id, a.id) AS id, COALESCE(b.m, a.m) AS m, COALESCE(b.d, a.d) AS d, COALESCE(b.x, a.x) AS x,
             b.id IS NOT NULL AS old, a.id IS NOT NULL AS new
      FROM b FULL JOIN a ON a.id = b.id AND a.m = b.m AND a.d IS NOT DISTINCT FROM b.d AND a.x IS NOT DISTINCT FROM b.x),
f AS (SELECT *, id IN (SELECT id FROM b) AS known, id IN (SELECT id FROM a) AS stays FROM g)
SELECT m AS month_start, d AS neighborhood_district, x AS battalion, COUNT(*) FILTER (old) AS ids_before, COUNT(*) FILTER (new) AS ids_after,
       COUNT(*) FILTER (new AND NOT known) AS added, COUNT(*) FILTER (old AND NOT stays) AS removed,
       COUNT(*) FILTER (new AND NOT old AND known) AS moved_in, COUNT(*) FILTER (old AND NOT new AND stays) AS moved_out
FROM f GROUP BY ALL
