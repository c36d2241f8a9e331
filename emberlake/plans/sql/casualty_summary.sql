-- Casualties per year and district, and rows with any casualty.
SELECT CAST(year(incident_day) AS INTEGER) AS year, neighborhood_district,
       CAST(COALESCE(SUM(fire_fatalities), 0) AS BIGINT) AS fire_fatalities,
       CAST(COALESCE(SUM(fire_injuries), 0) AS BIGINT) AS fire_injuries,
       CAST(COALESCE(SUM(civilian_fatalities), 0) AS BIGINT) AS civilian_fatalities,
       CAST(COALESCE(SUM(civilian_injuries), 0) AS BIGINT) AS civilian_injuries,
       COUNT(*) FILTER (WHERE fire_fatalities > 0 OR fire_injuries > 0 OR civilian_fatalities > 0
                        OR civilian_injuries > 0) AS casualty_rows
FROM lake_incidents GROUP BY 1, 2
