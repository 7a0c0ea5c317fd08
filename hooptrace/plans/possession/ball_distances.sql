-- uses: canonical_positions
SELECT p.game_id, p.frame_seq, p.player_id,
       sqrt(pow(p.x_m - b.x_m, 2) + pow(p.y_m - b.y_m, 2)) AS ball_m
FROM canonical_positions p
LEFT JOIN canonical_positions b
  ON b.game_id = p.game_id AND b.frame_seq = p.frame_seq AND b.player_id = -1
WHERE p.player_id > -1
