-- uses: canonical_positions
SELECT a.game_id, a.player_id, a.frame_seq,
       sqrt(pow(a.x_m - b.x_m, 2) + pow(a.y_m - b.y_m, 2)) AS jump_m, jump_m * 25 AS speed,
       coalesce(sqrt(pow(a.x_m - c.x_m, 2) + pow(a.y_m - c.y_m, 2)) * 12.5 < 12, false) AS spike
FROM canonical_positions a
JOIN canonical_positions b
  ON b.game_id = a.game_id AND b.player_id = a.player_id AND b.frame_seq = a.frame_seq + 1
LEFT JOIN canonical_positions c
  ON c.game_id = a.game_id AND c.player_id = a.player_id AND c.frame_seq = a.frame_seq + 2
WHERE a.player_id > -1 AND speed >= 12
