-- Source rows whose id is not incident number followed by exposure number.
SELECT id, incident_number, exposure_number FROM incident_rows
WHERE incident_number IS NOT NULL AND exposure_number IS NOT NULL
  AND id IS DISTINCT FROM (regexp_replace(incident_number, '^\s+|\s+$', '', 'g') || regexp_replace(exposure_number, '^\s+|\s+$', '', 'g'))
