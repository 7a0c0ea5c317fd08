-- uses: cast_schema, file_statuses
SELECT * FROM cast_schema
WHERE file_id IN (SELECT file_id FROM file_statuses WHERE status = 'current')
