-- Stored rows and measure sums per battalion as stored.
SELECT battalion, COUNT(*) AS rows,
       CAST(COALESCE(SUM(suppression_units), 0) AS BIGINT) AS suppression_units,
       CAST(COALESCE(SUM(suppression_personnel), 0) AS BIGINT) AS suppression_personnel,
       CAST(COALESCE(SUM(ems_units), 0) AS BIGINT) AS ems_units,
       CAST(COALESCE(SUM(ems_personnel), 0) AS BIGINT) AS ems_personnel,
       CAST(COALESCE(SUM(other_units), 0) AS BIGINT) AS other_units,
       CAST(COALESCE(SUM(other_personnel), 0) AS BIGINT) AS other_personnel,
       CAST(COALESCE(SUM(fire_fatalities), 0) AS BIGINT) AS fire_fatalities,
       CAST(COALESCE(SUM(fire_injuries), 0) AS BIGINT) AS fire_injuries,
       CAST(COALESCE(SUM(civilian_fatalities), 0) AS BIGINT) AS civilian_fatalities,
       CAST(COALESCE(SUM(civilian_injuries), 0) AS BIGINT) AS civilian_injuries
FROM lake_incidents
GROUP BY battalion
