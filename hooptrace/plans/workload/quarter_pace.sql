-- uses: live_moves
WITH halves AS (
    SELECT player_id, game_id, avg(speed) FILTER (quarter IN (1, 2)) AS early,
           avg(speed) FILTER (quarter IN (3, 4)) AS late
    FROM live_moves
    GROUP BY ALL
),
ratios AS (
    SELECT player_id, count(*) AS n, avg(late / early) AS second_half_ratio
    FROM halves
    WHERE early > 0 AND late IS NOT NULL
    GROUP BY ALL
)
SELECT player_id,
       avg(speed) FILTER (quarter = 1) AS q1_speed, avg(speed) FILTER (quarter = 2) AS q2_speed,
       avg(speed) FILTER (quarter = 3) AS q3_speed, avg(speed) FILTER (quarter = 4) AS q4_speed,
       avg(speed) FILTER (quarter >= 5) AS overtime_speed,
       coalesce(n, 0) AS compared_games, second_half_ratio
FROM live_moves LEFT JOIN ratios USING (player_id)
GROUP BY ALL
