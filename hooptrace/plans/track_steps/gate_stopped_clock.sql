-- uses: track_steps
SELECT game_id, quarter, player_id, frame_seq, game_clock,
       CASE WHEN stopped THEN 0 ELSE step_m END AS step_m
FROM track_steps
