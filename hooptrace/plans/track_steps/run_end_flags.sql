-- uses: smoothed_speed_frames
SELECT game_id, quarter, player_id, frame_seq, game_clock, speed_zone, run_end
FROM smoothed_speed_frames
