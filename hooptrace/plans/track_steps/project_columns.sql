SELECT player_id, game_id, quarter, frame_seq, game_clock, x_loc, y_loc
FROM moments
WHERE player_id > -1
