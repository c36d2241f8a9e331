-- The twenty places with the most distinct incidents.
SELECT CAST(ROW_NUMBER() OVER (ORDER BY incidents DESC, address_key COLLATE "C") AS INTEGER) AS rank,
       address_key, incidents, first_day, last_day
FROM (SELECT upper(regexp_replace(regexp_replace(address, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS address_key,
             COUNT(DISTINCT incident_number) AS incidents, MIN(incident_day) AS first_day, MAX(incident_day) AS last_day
      FROM lake_incidents WHERE address IS NOT NULL AND regexp_replace(regexp_replace(address, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g') <> '' GROUP BY 1)
QUALIFY rank <= 20
