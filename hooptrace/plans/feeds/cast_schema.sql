-- uses: file_cells
SELECT file_id, line_no,
       max(whole) FILTER (name = 'game_id') AS game_id,
       max(whole) FILTER (name = 'event_id') AS event_id,
       try_cast(max(whole) FILTER (name = 'quarter') AS INT) AS quarter,
       max(whole) FILTER (name = 'team_id') AS team_id,
       max(whole) FILTER (name = 'player_id') AS player_id,
       max(fractional) FILTER (name = 'x_loc') AS x_loc,
       max(fractional) FILTER (name = 'y_loc') AS y_loc,
       max(fractional) FILTER (name = 'radius') AS radius,
       max(fractional) FILTER (name = 'game_clock') AS game_clock,
       max(fractional) FILTER (name = 'shot_clock') AS shot_clock
FROM file_cells
WHERE feed = 'moments'
GROUP BY ALL
