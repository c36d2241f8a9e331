-- Per primary situation: minutes within which half and nine tenths of the incidents end, counting open ones.
WITH r AS (SELECT primary_situation,
                  CASE WHEN regexp_matches(alarm_dttm, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}$') THEN TRY_CAST(replace(alarm_dttm, 'T', ' ') AS TIMESTAMP) END AS alarm,
                  CASE WHEN regexp_matches(arrival_dttm, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}$') THEN TRY_CAST(replace(arrival_dttm, 'T', ' ') AS TIMESTAMP) END AS arrival,
                  CASE WHEN regexp_matches(close_dttm, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}$') THEN TRY_CAST(replace(close_dttm, 'T', ' ') AS TIMESTAMP) END AS closed
           FROM incident_rows),
k AS (SELECT primary_situation, closed IS NOT NULL AS ended,
             epoch_ms(COALESCE(closed, (SELECT greatest(MAX(alarm), MAX(arrival), MAX(closed)) FROM r))) - epoch_ms(alarm) AS ms
      FROM r WHERE alarm IS NOT NULL AND (closed IS NULL OR closed >= alarm)),
d AS (SELECT primary_situation, ms, COUNT(*) FILTER (ended) AS c, COUNT(*) AS n FROM k GROUP BY ALL),
a AS (SELECT *, SUM(n) OVER (PARTITION BY primary_situation ORDER BY ms DESC) AS at_risk FROM d),
s AS (SELECT *, product(1 - c / at_risk) OVER (PARTITION BY primary_situation ORDER BY ms) AS share FROM a)
SELECT primary_situation, SUM(n)::BIGINT AS n, SUM(n - c)::BIGINT AS open_n,
       MIN(ms) FILTER (c > 0 AND share <= 0.5 + 1e-9) / 60000 AS p50_minutes,
       MIN(ms) FILTER (c > 0 AND share <= 0.1 + 1e-9) / 60000 AS p90_minutes
FROM s GROUP BY primary_situation
