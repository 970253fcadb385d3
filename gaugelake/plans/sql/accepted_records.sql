SELECT device_id, device_type, value, unit, status, event_time, event_date
FROM accepted
