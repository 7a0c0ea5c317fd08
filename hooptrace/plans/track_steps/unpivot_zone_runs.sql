-- uses: zone_run_counts
SELECT player_id, 'slow' AS speed_zone, slow AS number_of_runs FROM zone_run_counts
UNION ALL SELECT player_id, 'normal', normal FROM zone_run_counts
UNION ALL SELECT player_id, 'fast', fast FROM zone_run_counts
