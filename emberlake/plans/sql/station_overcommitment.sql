-- Per station and month: most incidents open at once, and minutes with more open than it has engines.
WITH r AS (SELECT CASE WHEN regexp_matches(regexp_replace(station_area, '^\s+|\s+$', '', 'g'), '^\d$') THEN '0' || regexp_replace(station_area, '^\s+|\s+$', '', 'g') ELSE regexp_replace(station_area, '^\s+|\s+$', '', 'g') END AS station_area, incident_number,
                  CASE WHEN regexp_matches(alarm_dttm, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}$') THEN TRY_CAST(replace(alarm_dttm, 'T', ' ') AS TIMESTAMP) END AS alarm,
                  CASE WHEN regexp_matches(close_dttm, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}$') THEN TRY_CAST(replace(close_dttm, 'T', ' ') AS TIMESTAMP) END AS closed
           FROM lake_incidents WHERE incident_number IS NOT NULL),
i AS (SELECT station_area, incident_number, MIN(alarm) AS a, MAX(closed) AS b FROM r
      WHERE station_area IN (SELECT station_area FROM fire_stations) GROUP BY ALL HAVING MAX(closed) > MIN(alarm)),
m AS (SELECT *, unnest(generate_series(date_trunc('month', a), b, INTERVAL 1 MONTH))::TIMESTAMP AS month FROM i),
c AS (SELECT station_area, month, greatest(a, month) AS a, least(b, month + INTERVAL 1 MONTH) AS b FROM m WHERE b > month),
t AS (SELECT station_area, month, a AS moment FROM c UNION SELECT station_area, month, b FROM c),
span AS (SELECT *, LEAD(moment) OVER (PARTITION BY station_area, month ORDER BY moment) AS until FROM t),
busy AS (SELECT span.station_area, span.month, moment, until, COUNT(*) AS open
         FROM span JOIN c ON c.station_area = span.station_area AND c.month = span.month AND c.a <= moment AND c.b > moment
         GROUP BY ALL)
SELECT station_area, month::DATE AS month_start, MAX(open) AS peak_open,
       COALESCE(SUM(CASE WHEN open > engine_companies THEN epoch_ms(until) - epoch_ms(moment) END), 0) / 60000 AS over_minutes
FROM busy JOIN fire_stations USING (station_area) GROUP BY ALL
