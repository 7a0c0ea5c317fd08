-- uses: live_moves, distance_report
SELECT player_id, n_games, seconds, metres, metres * 720 / seconds AS metres_per_12,
       distance AS reported_distance, distance / nullif(metres_per_12, 0) AS inflation
FROM (
    SELECT player_id, count(DISTINCT game_id) AS n_games, count(*) / 25 AS seconds,
           sum(move_m) AS metres
    FROM live_moves
    GROUP BY ALL
)
LEFT JOIN distance_report USING (player_id)
