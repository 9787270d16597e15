SELECT
    run_id, table_name,
    row_number() OVER (PARTITION BY run_id ORDER BY table_name)::INTEGER AS clear_order,
    count(*) OVER (PARTITION BY run_id)::INTEGER AS table_count
FROM (SELECT DISTINCT run_id, table_name FROM listing_entries)
