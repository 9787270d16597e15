-- Plain least-squares predictions, with the true duration of the imports that finished.
WITH imports AS (
    SELECT *, CASE WHEN import_exit = 0 AND isfinite(import_seconds) AND import_seconds > 0
        THEN import_seconds END AS actual_seconds
    FROM promotion_runs
    WHERE run_mode IN ('full', 'replace') AND export_bytes > 0
),
lines AS (
    SELECT
        run_mode,
        CASE WHEN count(DISTINCT export_bytes) = 1 THEN 0
            ELSE regr_slope(ln(actual_seconds), ln(export_bytes)) END AS slope,
        avg(ln(actual_seconds)) - slope * avg(ln(export_bytes)) AS intercept
    FROM imports
    WHERE started_at < '2025-07-01' AND actual_seconds IS NOT NULL
    GROUP BY run_mode
)
SELECT run_id, run_mode, exp(intercept + slope * ln(export_bytes)) AS line_seconds, actual_seconds
FROM imports LEFT JOIN lines USING (run_mode)
WHERE started_at >= '2025-07-01'
