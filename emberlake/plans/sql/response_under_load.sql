-- Per battalion and number of its other incidents open at an alarm: incidents and mean response minutes.
WITH r AS (SELECT upper(regexp_replace(battalion, '^\s+|\s+$', '', 'g')) AS battalion, incident_number,
                  CASE WHEN regexp_matches(alarm_dttm, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}$') THEN TRY_CAST(replace(alarm_dttm, 'T', ' ') AS TIMESTAMP) END AS alarm,
                  CASE WHEN regexp_matches(arrival_dttm, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}$') THEN TRY_CAST(replace(arrival_dttm, 'T', ' ') AS TIMESTAMP) END AS arrival,
                  CASE WHEN regexp_matches(close_dttm, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}$') THEN TRY_CAST(replace(close_dttm, 'T', ' ') AS TIMESTAMP) END AS closed
           FROM lake_incidents WHERE incident_number IS NOT NULL),
i AS (SELECT battalion, incident_number, MIN(alarm) AS alarm, MIN(arrival) AS arrival, MAX(closed) AS closed
      FROM r WHERE battalion <> '' GROUP BY ALL),
o AS (SELECT a.battalion, a.incident_number, ANY_VALUE(epoch_ms(a.arrival) - epoch_ms(a.alarm)) / 60000 AS minutes,
             COUNT(b.incident_number) AS open_before
      FROM i a LEFT JOIN i b ON b.battalion = a.battalion AND b.incident_number <> a.incident_number
                            AND b.alarm <= a.alarm AND b.closed > a.alarm
      WHERE a.arrival >= a.alarm GROUP BY ALL)
SELECT battalion, open_before, COUNT(*) AS incidents, AVG(minutes) AS mean_minutes FROM o GROUP BY ALL
