-- Rows and distinct incident numbers per five-digit zip code.
SELECT CASE WHEN regexp_matches(substr(regexp_replace(zipcode, '^\s+|\s+$', '', 'g'), 1, 5), '^\d{5}$') THEN substr(regexp_replace(zipcode, '^\s+|\s+$', '', 'g'), 1, 5) END AS zip5,
       COUNT(*) AS rows, COUNT(DISTINCT incident_number) AS incidents
FROM lake_incidents GROUP BY 1
