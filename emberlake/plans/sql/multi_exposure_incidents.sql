-- Incidents with at least two distinct exposures.
SELECT incident_number, COUNT(DISTINCT exposure_number) AS exposures, MIN(incident_day) AS first_day
FROM lake_incidents WHERE incident_number IS NOT NULL
GROUP BY incident_number HAVING COUNT(DISTINCT exposure_number) >= 2
