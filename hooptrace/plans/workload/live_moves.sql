-- uses: canonical_positions
SELECT a.game_id, a.player_id, a.frame_seq, a.team_id, a.quarter,
       sqrt(pow(a.x_m - b.x_m, 2) + pow(a.y_m - b.y_m, 2)) AS move_m, move_m * 25 AS speed
FROM canonical_positions a
JOIN canonical_positions b
  ON b.game_id = a.game_id AND b.player_id = a.player_id AND b.frame_seq = a.frame_seq + 1
WHERE a.player_id > -1 AND b.quarter = a.quarter AND b.game_clock < a.game_clock AND speed < 12
