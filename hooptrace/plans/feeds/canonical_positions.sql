SELECT game_id, frame_seq, player_id, team_id, quarter, event_id,
       x_loc::DOUBLE * 0.3048 AS x_m, y_loc::DOUBLE * 0.3048 AS y_m,
       radius::DOUBLE * 0.3048 AS height_m, game_clock, shot_clock
FROM moments
WHERE player_id >= -1 AND team_id IS NOT NULL AND quarter IS NOT NULL
  AND game_clock IS NOT NULL AND x_loc IS NOT NULL AND y_loc IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY game_id, frame_seq, player_id
    ORDER BY received_at DESC, event_id NULLS LAST, quarter, team_id, x_loc, y_loc,
             radius NULLS LAST, game_clock, shot_clock NULLS LAST
) = 1
