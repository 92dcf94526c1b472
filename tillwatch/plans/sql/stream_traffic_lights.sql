SELECT * FROM daily_traffic_lights
