-- uses: smoothed_speed_frames
SELECT game_id, player_id, name AS speed_zone,
       count(*) FILTER (run_end AND f.speed_zone = name) AS number_of_runs,
       coalesce(sum(step_m) FILTER (f.speed_zone = name), 0) AS total_distance
FROM smoothed_speed_frames f, (VALUES ('slow'), ('normal'), ('fast')) AS zones(name)
GROUP BY game_id, player_id, name
