-- uses: file_cells, file_statuses
SELECT file_id, line_no,
       max(whole) FILTER (name = 'game_id') AS game_id,
       max(whole) FILTER (name = 'eventnum') AS eventnum,
       try_cast(max(whole) FILTER (name = 'eventmsgtype') AS INT) AS eventmsgtype,
       try_cast(max(whole) FILTER (name = 'quarter') AS INT) AS quarter,
       max(raw) FILTER (name = 'pctimestring') AS pctimestring,
       max(raw) FILTER (name = 'homedescription') AS homedescription,
       max(raw) FILTER (name = 'visitordescription') AS visitordescription,
       max(whole) FILTER (name = 'player1_id') AS player1_id,
       max(whole) FILTER (name = 'player1_team_id') AS player1_team_id
FROM file_cells JOIN file_statuses USING (file_id, feed)
WHERE feed = 'events' AND status = 'current'
GROUP BY ALL
