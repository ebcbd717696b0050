SELECT * FROM {{all_alerts}} JOIN {{severity_weights}} USING (severity)
