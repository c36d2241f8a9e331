-- Monthly rows per leading digit of the situation code, with the month's share.
SELECT month_start, category, rows, rows / SUM(rows) OVER (PARTITION BY month_start) AS share
FROM (SELECT CAST(date_trunc('month', incident_day) AS DATE) AS month_start,
             CASE WHEN regexp_matches(substr(regexp_replace(primary_situation, '^\s+|\s+$', '', 'g'), 1, 1), '^[0-9]$')
                  THEN substr(regexp_replace(primary_situation, '^\s+|\s+$', '', 'g'), 1, 1) END AS category,
             COUNT(*) AS rows
      FROM lake_incidents GROUP BY 1, 2)
