-- uses: live_moves
WITH daily AS (
    SELECT player_id, game_date, sum(move_m) AS day_m
    FROM live_moves JOIN games USING (game_id)
    GROUP BY ALL
)
SELECT a.player_id, a.game_date, max(a.day_m) AS day_m,
       sum(b.day_m) FILTER (a.game_date - b.game_date < 7) AS week_m,
       sum(b.day_m) FILTER (a.game_date - b.game_date < 28) AS month_m,
       week_m / nullif(month_m / 4, 0) AS load_ratio,
       min(nullif(a.game_date - b.game_date, 0))::INT AS days_since_last
FROM daily a JOIN daily b ON b.player_id = a.player_id AND b.game_date <= a.game_date
GROUP BY a.player_id, a.game_date
