-- uses: smoothed_speed_frames
SELECT player_id,
       count(*) FILTER (run_end AND speed_zone = 'slow') AS slow,
       count(*) FILTER (run_end AND speed_zone = 'normal') AS normal,
       count(*) FILTER (run_end AND speed_zone = 'fast') AS fast
FROM smoothed_speed_frames
GROUP BY ALL
