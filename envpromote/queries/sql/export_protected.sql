SELECT table_name, row_id, count(value)::INTEGER AS filled_values
FROM all_values
WHERE env = 'prod' AND table_name IN (FROM narrow)
GROUP BY ALL
