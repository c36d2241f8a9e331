-- Rows with two or more and three or more alarms per year.
SELECT * FROM (
  SELECT CAST(year(incident_day) AS INTEGER) AS year,
         COUNT(*) FILTER (WHERE number_of_alarms >= 2) AS two_plus,
         COUNT(*) FILTER (WHERE number_of_alarms >= 3) AS three_plus,
         MAX(number_of_alarms) AS max_alarms
  FROM lake_incidents GROUP BY 1)
WHERE two_plus > 0
