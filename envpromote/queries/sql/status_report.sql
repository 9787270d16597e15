SELECT
    target_env, run_id,
    (SELECT count(*) FROM cms_users WHERE env = target_env) AS user_count,
    (SELECT count(*) FROM cms_settings WHERE env = target_env) AS settings_count,
    (SELECT count(*) FROM cms_files WHERE env = target_env) AS file_count,
    (SELECT count(*) FROM images WHERE env = target_env AND found) AS working_refs,
    CASE WHEN backup_bytes > 0
        THEN target_env || strftime(started_at, '_full_backup_%Y%m%d_%H%M%S.dump')
    END AS backup_name
FROM promotion_runs
WHERE target_env IS NOT NULL AND import_exit IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY target_env ORDER BY started_at DESC, run_id DESC) = 1
