-- uses: game_distance, stated_minutes
SELECT game_id, player_id, metres, coalesce(n_statements, 0) AS minutes_rows, sec,
       metres * 720 / nullif(sec::DOUBLE, 0) AS metres_per_12
FROM game_distance LEFT JOIN stated_minutes USING (game_id, player_id)
