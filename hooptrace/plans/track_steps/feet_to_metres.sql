SELECT game_id, quarter, player_id, frame_seq, game_clock,
       x_loc::DOUBLE * 0.3048 AS x_m, y_loc::DOUBLE * 0.3048 AS y_m
FROM moments
