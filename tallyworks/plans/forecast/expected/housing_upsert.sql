SELECT 'base' AS source, row_id AS source_id, 0 AS release_no, * EXCLUDE (row_id)
FROM housing_months ANTI JOIN housing_updates USING (report_month, district, dwelling_type)
UNION ALL BY NAME
SELECT 'update' AS source, update_id AS source_id, * EXCLUDE (update_id)
FROM housing_updates AS u
WHERE NOT EXISTS (
    SELECT 1 FROM housing_updates AS newer
    WHERE newer.release_no > u.release_no
      AND newer.report_month = u.report_month AND newer.district = u.district AND newer.dwelling_type = u.dwelling_type
)
