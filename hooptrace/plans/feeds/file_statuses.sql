SELECT f.file_id, f.feed,
       CASE WHEN f.body IS NULL THEN 'unreadable'
            WHEN EXISTS (
                SELECT 1 FROM csv_files later
                WHERE later.feed = f.feed AND later.file_name = f.file_name
                  AND later.body IS NOT NULL
                  AND (later.received_at, later.file_id) > (f.received_at, f.file_id)
            ) THEN 'replaced'
            ELSE 'current' END AS status
FROM csv_files f
