-- uses: track_speeds
SELECT game_id, quarter, player_id, frame_seq, game_clock, speed, smoothed_speed FROM track_speeds
