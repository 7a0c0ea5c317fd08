-- uses: track_speeds
WITH widths(width) AS (VALUES (1), (5), (10), (25)),
zones(speed_zone, low, high) AS (VALUES ('slow', 0, 2), ('normal', 2, 8), ('fast', 8, 12)),
smoothed AS (
    SELECT *, CASE WHEN count(*) OVER ahead = width THEN avg(speed) OVER ahead END AS mean_speed
    FROM track_speeds, widths
    WINDOW ahead AS (
        PARTITION BY width, game_id, quarter, player_id ORDER BY place
        ROWS BETWEEN CURRENT ROW AND width - 1 FOLLOWING
    )
),
kept AS (
    SELECT width, speed_zone, player_id, lead(speed_zone) OVER track <> speed_zone AS run_end,
           sqrt(coalesce(pow(x_m - lead(x_m) OVER track, 2), 0)
              + coalesce(pow(y_m - lead(y_m) OVER track, 2), 0)) AS bridged_m
    FROM smoothed JOIN zones ON mean_speed >= low AND mean_speed < high
    WINDOW track AS (PARTITION BY width, game_id, quarter, player_id ORDER BY place)
)
SELECT width, speed_zone, count(player_id) AS kept_rows, count(DISTINCT player_id) AS players,
       count(*) FILTER (run_end) AS number_of_runs, coalesce(sum(bridged_m), 0) AS total_distance
FROM (SELECT * FROM widths, zones) LEFT JOIN kept USING (width, speed_zone)
GROUP BY ALL
