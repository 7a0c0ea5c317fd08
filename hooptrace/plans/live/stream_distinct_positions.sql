SELECT DISTINCT game_id, frame_seq, player_id, x_loc, y_loc
FROM moments
WHERE player_id IS NOT NULL AND x_loc IS NOT NULL AND y_loc IS NOT NULL
