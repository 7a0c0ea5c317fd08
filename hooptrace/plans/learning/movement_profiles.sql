-- uses: live_moves
SELECT player_id, count(*) AS moves, avg(speed) AS mean_speed, avg((speed >= 8)::INT) AS fast_share,
       avg(basket_m) AS mean_basket_m, avg(abs(y_m - 7.62)) AS mean_wide_m,
       avg((basket_m < 3)::INT) AS inside_share, avg((basket_m > 6.5)::INT) AS outside_share
FROM live_moves
JOIN (
    SELECT *, sqrt(least(pow(x_m - 1.65, 2), pow(x_m - 27, 2)) + pow(y_m - 7.62, 2)) AS basket_m
    FROM canonical_positions
) USING (game_id, frame_seq, player_id)
GROUP BY ALL
HAVING count(*) >= 250
