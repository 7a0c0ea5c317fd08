-- Every row of a player's track, with its place in the track and its step to the next row.
SELECT game_id, quarter, player_id, frame_seq, game_clock, x_m, y_m,
       row_number() OVER track AS place,
       sqrt(coalesce(pow(x_m - lead(x_m) OVER track, 2), 0)
          + coalesce(pow(y_m - lead(y_m) OVER track, 2), 0)) AS step_m,
       coalesce(game_clock = lead(game_clock) OVER track, false) AS stopped
FROM (SELECT *, x_loc::DOUBLE * 0.3048 AS x_m, y_loc::DOUBLE * 0.3048 AS y_m FROM moments)
WHERE player_id > -1
WINDOW track AS (
    PARTITION BY game_id, quarter, player_id
    ORDER BY game_clock DESC NULLS LAST, frame_seq, x_loc NULLS LAST, y_loc NULLS LAST
)
