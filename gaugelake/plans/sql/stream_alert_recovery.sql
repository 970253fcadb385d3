SELECT alerts.device_id, alerts.event_time AS alert_time, min(oks.event_time) AS recovered_at,
    epoch_us(recovered_at) - epoch_us(alert_time) AS recovery_us
FROM (FROM accepted WHERE status = 'ALERT') AS alerts
LEFT JOIN (FROM accepted WHERE status = 'OK') AS oks ON oks.device_id = alerts.device_id
    AND oks.event_time > alerts.event_time AND oks.event_time <= alerts.event_time + INTERVAL 6 HOURS
GROUP BY alerts.device_id, alerts.event_time
