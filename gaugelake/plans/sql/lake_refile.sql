SELECT device_id, device_type, value, unit, status, event_time, event_time::DATE AS event_date
FROM local_date_readings
