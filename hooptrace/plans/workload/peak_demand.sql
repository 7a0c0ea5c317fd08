-- uses: live_moves
WITH loads AS (
    SELECT player_id, game_id, window_seconds, sum(move_m) OVER (
        PARTITION BY player_id, game_id, window_seconds ORDER BY frame_seq
        RANGE BETWEEN CURRENT ROW AND 25 * window_seconds - 1 FOLLOWING
    ) AS load_m
    FROM live_moves, (VALUES (1), (5), (60)) AS lengths(window_seconds)
)
SELECT player_id, window_seconds, max(peak) AS peak_m, avg(peak) AS mean_game_peak_m,
       count(*) AS n_games
FROM (SELECT player_id, game_id, window_seconds, max(load_m) AS peak FROM loads GROUP BY ALL)
GROUP BY ALL
