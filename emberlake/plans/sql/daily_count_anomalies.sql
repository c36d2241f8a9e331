-- Days more than three deviations from the previous 28 days' counts.
WITH b AS (SELECT MIN(incident_day) AS lo, MAX(incident_day) AS hi FROM lake_incidents),
days AS (SELECT CAST(x AS DATE) AS day FROM b, generate_series(b.lo, b.hi, INTERVAL 1 DAY) t(x)),
c AS (SELECT incident_day AS day, COUNT(*) AS rows FROM lake_incidents GROUP BY 1),
g AS (SELECT days.day, COALESCE(c.rows, 0) AS rows FROM days LEFT JOIN c ON c.day = days.day),
s AS (SELECT day, rows, ROW_NUMBER() OVER (ORDER BY day) AS i,
             AVG(rows) OVER (ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS mean_28,
             STDDEV_POP(rows) OVER (ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS std_28
      FROM g)
SELECT day, CAST(rows AS BIGINT) AS rows, mean_28, std_28, (rows - mean_28) / std_28 AS z
FROM s WHERE i > 28 AND std_28 <> 0 AND abs((rows - mean_28) / std_28) > 3
