SELECT game_id, team_id,
       to_timestamp(5 * (floor(epoch_us(captured_at) / 5e6) - back)) AS window_start,
       count(*) AS n_rows, avg(x_m) AS mean_x_m, avg(y_m) AS mean_y_m,
       avg(sqrt(least(pow(x_m - 1.65, 2), pow(x_m - 27, 2)) + pow(y_m - 7.62, 2))) AS mean_basket_m
FROM (SELECT *, x_loc::DOUBLE * 0.3048 AS x_m, y_loc::DOUBLE * 0.3048 AS y_m FROM moments),
     range(2) AS slides(back)
WHERE player_id > -1 AND team_id IS NOT NULL AND x_m IS NOT NULL AND y_m IS NOT NULL
GROUP BY ALL
