SELECT game_id, event_id, player_id, frame_seq,
       x_loc::DOUBLE * 0.3048 AS x_m, y_loc::DOUBLE * 0.3048 AS y_m,
       sqrt(coalesce(least(pow(x_m - 1.65, 2), pow(x_m - 27, 2)), 0)
          + coalesce(pow(y_m - 7.62, 2), 0)) AS basket_m
FROM moments
WHERE player_id > -1
