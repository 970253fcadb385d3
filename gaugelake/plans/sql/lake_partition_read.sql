SELECT *
FROM lake_readings
WHERE event_date BETWEEN DATE '2026-03-09' AND DATE '2026-03-15' AND device_type = 'co2'
