-- Chains of incidents at one place, each within an hour of the one before (plain sessionization).
WITH r AS (SELECT incident_number, CASE WHEN regexp_matches(alarm_dttm, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}$') THEN TRY_CAST(replace(alarm_dttm, 'T', ' ') AS TIMESTAMP) END AS t, NULLIF(upper(regexp_replace(regexp_replace(address, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '') AS k
           FROM lake_incidents WHERE incident_number IS NOT NULL),
f AS (SELECT incident_number, arg_min(k, (t, k)) AS address_key, MIN(t) AS t FROM r
      WHERE t IS NOT NULL AND k IS NOT NULL GROUP BY incident_number),
s AS (SELECT address_key, t, CASE WHEN LAG(t) OVER w IS NULL OR epoch_ms(t) - epoch_ms(LAG(t) OVER w) > 3600000
                                  THEN 1 ELSE 0 END AS starts
      FROM f WINDOW w AS (PARTITION BY address_key ORDER BY t)),
n AS (SELECT address_key, t, SUM(starts) OVER (PARTITION BY address_key ORDER BY t ROWS UNBOUNDED PRECEDING) AS chain FROM s)
SELECT address_key, MIN(t) AS chain_start, MAX(t) AS chain_end, COUNT(*) AS incidents
FROM n GROUP BY address_key, chain HAVING COUNT(*) >= 2
