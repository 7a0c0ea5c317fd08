-- uses: unpivot_zone_runs, zone_distance
SELECT player_id, speed_zone, number_of_runs, coalesce(total_distance, 0) AS total_distance
FROM unpivot_zone_runs LEFT JOIN zone_distance USING (player_id, speed_zone)
