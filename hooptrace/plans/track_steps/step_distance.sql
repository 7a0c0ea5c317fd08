-- uses: track_steps
SELECT game_id, quarter, player_id, frame_seq, game_clock, step_m FROM track_steps
