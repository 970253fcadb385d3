WITH judged AS (
    SELECT readings.*, types.unit AS own_unit,
        CASE WHEN types.unit IS NULL THEN 'quarantined'
            WHEN readings.unit = types.unit THEN 'unchanged'
            WHEN device_type = 'temperature' AND readings.unit = '°F' THEN 'converted'
            WHEN translate(trim(readings.unit, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
                    = translate(trim(types.unit, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
                OR device_type = 'temperature' AND readings.unit IN ('C', '℃', 'Â°C')
                OR device_type = 'humidity' AND readings.unit IN ('%RH', 'pct') THEN 'relabelled'
            ELSE 'quarantined' END AS outcome
    FROM lake_readings AS readings LEFT JOIN device_types AS types USING (device_type)
)
SELECT device_id, device_type, if(outcome = 'converted', (value - 32) * 5 / 9, value) AS value,
    if(outcome = 'quarantined', judged.unit, own_unit) AS unit, status, event_time, event_date,
    judged.unit AS sent_unit, outcome
FROM judged
