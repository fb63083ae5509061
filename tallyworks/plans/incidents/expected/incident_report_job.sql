-- uses: incident_kpis
SELECT * FROM incident_kpis
