"""Reference SQL (DuckDB dialect) for the backup retention jobs."""

RETENTION = """
backups AS (
  SELECT DISTINCT file_id, host, deployment,
         try_strptime(regexp_extract(path, 'config\\.backup\\.(.*)$', 1), '%Y-%m-%dT%H:%M:%S%z') AS taken_at
  FROM yaml_files WHERE kind = 'client_config_backup'),
retention AS (
  SELECT file_id, host, deployment, taken_at,
         CASE WHEN row_number() OVER (PARTITION BY host ORDER BY taken_at DESC NULLS LAST, file_id DESC) <= 10
              THEN 'kept' ELSE 'expired' END AS status
  FROM backups)
"""
RETENTION_SPLIT_SQL = f"WITH {RETENTION} SELECT * FROM retention"
BACKUP_RETENTION_REPORT_SQL = f"""
WITH {RETENTION}
SELECT host, count(*) AS backups, count(*) FILTER (WHERE status = 'kept') AS kept,
       count(*) FILTER (WHERE status = 'expired') AS expired,
       min(taken_at) FILTER (WHERE status = 'kept') AS oldest_kept_at, max(taken_at) AS newest_at
FROM retention GROUP BY host
"""
