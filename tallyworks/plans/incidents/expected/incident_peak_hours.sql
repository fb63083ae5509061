-- uses: incident_hourly_profile
SELECT hour, incidents, row_number() OVER (ORDER BY incidents DESC, hour)::INTEGER AS position
FROM incident_hourly_profile
QUALIFY position <= 5
