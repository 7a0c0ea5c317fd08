-- uses: track_speeds
WITH kept AS (
    SELECT *,
           CASE WHEN smoothed_speed < 2 THEN 'slow'
                WHEN smoothed_speed < 8 THEN 'normal' ELSE 'fast' END AS speed_zone
    FROM track_speeds
    WHERE smoothed_speed < 12
)
SELECT game_id, quarter, player_id, row_number() OVER track AS row_no, frame_seq, game_clock,
       speed, smoothed_speed, speed_zone,
       sqrt(coalesce(pow(x_m - lead(x_m) OVER track, 2), 0)
          + coalesce(pow(y_m - lead(y_m) OVER track, 2), 0)) AS step_m,
       coalesce(lead(speed_zone) OVER track <> speed_zone, false) AS run_end
FROM kept
WINDOW track AS (PARTITION BY game_id, quarter, player_id ORDER BY place)
