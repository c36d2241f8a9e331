-- Rows and civilian casualties per detector presence, operation and effectiveness.
SELECT detectors_present, detector_operation, detector_effectiveness, COUNT(*) AS rows,
       CAST(COALESCE(SUM(civilian_injuries), 0) AS BIGINT) AS civilian_injuries,
       CAST(COALESCE(SUM(civilian_fatalities), 0) AS BIGINT) AS civilian_fatalities
FROM lake_incidents WHERE detectors_present IS NOT NULL GROUP BY 1, 2, 3
