-- uses: join_event_actor
SELECT * FROM join_event_actor
ORDER BY game_id, event_id, game_clock DESC NULLS LAST, frame_seq, player_id, shot_clock, x_m, y_m
