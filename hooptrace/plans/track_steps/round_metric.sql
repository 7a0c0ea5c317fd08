-- uses: zone_distance
SELECT player_id, speed_zone, round(total_distance, 2) AS total_distance FROM zone_distance
