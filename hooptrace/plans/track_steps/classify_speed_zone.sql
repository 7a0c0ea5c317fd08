-- uses: smoothed_speed_frames
SELECT game_id, quarter, player_id, frame_seq, game_clock, smoothed_speed, speed_zone
FROM smoothed_speed_frames
