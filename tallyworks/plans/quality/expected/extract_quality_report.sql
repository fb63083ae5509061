-- uses: logged_incidents, dated_lines, clean_subscribers, parsed_returns
WITH checks(rule_name, passed) AS (
    SELECT 'known_line', line_name IS NOT NULL FROM logged_incidents
    UNION ALL SELECT 'positive_delay', min_delay > 0 FROM logged_incidents
    UNION ALL SELECT 'known_code', code IN (SELECT code FROM delay_codes) FROM logged_incidents
    UNION ALL SELECT 'log_date', incident_date IS NOT NULL FROM logged_incidents WHERE log_id IS NOT NULL
    UNION ALL SELECT 'order_date', order_date IS NOT NULL FROM dated_lines
    UNION ALL SELECT 'ship_date', ship_date IS NOT NULL FROM dated_lines
    UNION ALL SELECT 'total_charges', subscriber_id IN (SELECT subscriber_id FROM clean_subscribers) FROM subscribers
    UNION ALL SELECT 'report_month', period IS NOT NULL FROM parsed_returns
    UNION ALL SELECT 'surveyed', surveyed = 'Yes' FROM parsed_returns
    UNION ALL SELECT 'completions', completions IS NOT NULL FROM parsed_returns
)
SELECT rule AS rule_name,
       count(checks.rule_name) AS rows_checked,
       rows_checked - count(*) FILTER (passed) AS rows_failed
FROM unnest([
    'known_line', 'positive_delay', 'known_code', 'log_date', 'order_date', 'ship_date',
    'total_charges', 'report_month', 'surveyed', 'completions'
]) AS rules(rule) LEFT JOIN checks ON rule = checks.rule_name
GROUP BY rule
