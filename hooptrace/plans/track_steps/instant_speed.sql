-- uses: track_steps
SELECT game_id, quarter, player_id, frame_seq, game_clock, step_m / 0.04::FLOAT::DOUBLE AS speed
FROM track_steps
