-- uses: distance_report, speed_zone_report, rebound_report
WITH zones AS (
    SELECT player_id,
           max(number_of_runs) FILTER (speed_zone = 'slow') AS slow_runs,
           max(number_of_runs) FILTER (speed_zone = 'normal') AS normal_runs,
           max(number_of_runs) FILTER (speed_zone = 'fast') AS fast_runs,
           max(total_distance) FILTER (speed_zone = 'slow') AS slow_m,
           max(total_distance) FILTER (speed_zone = 'normal') AS normal_m,
           max(total_distance) FILTER (speed_zone = 'fast') AS fast_m
    FROM speed_zone_report
    GROUP BY ALL
)
SELECT *
FROM distance_report FULL JOIN zones USING (player_id) FULL JOIN rebound_report USING (player_id)
