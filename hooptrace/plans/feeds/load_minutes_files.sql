-- uses: file_cells, file_statuses
WITH loaded AS (
    SELECT file_id, line_no,
           max(whole) FILTER (name = 'game_id') AS game_id,
           max(whole) FILTER (name = 'player_id') AS player_id,
           max(fractional) FILTER (name = 'sec') AS sec
    FROM file_cells JOIN file_statuses USING (file_id, feed)
    WHERE feed = 'minutes' AND status = 'current'
    GROUP BY ALL
)
SELECT *,
       CASE WHEN game_id IS NULL OR player_id IS NULL THEN 'no_key'
            WHEN sec IS NULL OR sec <= 0 THEN 'no_time'
            WHEN count(*) OVER (PARTITION BY game_id, player_id) > 1 THEN 'repeated'
            ELSE 'ok' END AS status
FROM loaded
