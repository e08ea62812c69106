"""DuckDB reference query for detecting duplicate source files."""

REPEATED_DELIVERIES = """
SELECT file_id, file_name, octet_length(file_bytes) AS n_bytes,
       first(file_id) OVER (PARTITION BY file_bytes ORDER BY arrived_at, file_id) AS first_file_id
FROM incident_files QUALIFY file_id <> first_file_id
"""
