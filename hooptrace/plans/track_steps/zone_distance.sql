-- uses: smoothed_speed_frames
SELECT player_id, speed_zone, sum(step_m) AS total_distance FROM smoothed_speed_frames GROUP BY ALL
