-- uses: nearest_to_ball
SELECT b.game_id, b.frame_seq, b.quarter, b.game_clock,
       a.shot_clock AS clock_before, b.shot_clock AS clock_after, n.player_id, n.team_id, n.ball_m
FROM canonical_positions b
JOIN canonical_positions a
  ON a.game_id = b.game_id AND a.player_id = b.player_id AND a.quarter = b.quarter
 AND a.frame_seq = b.frame_seq - 1
LEFT JOIN nearest_to_ball n ON n.game_id = b.game_id AND n.frame_seq = b.frame_seq
WHERE b.player_id = -1 AND b.shot_clock > a.shot_clock
