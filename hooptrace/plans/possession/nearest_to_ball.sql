-- uses: canonical_positions, ball_distances
SELECT game_id, frame_seq, player_id, team_id, x_m, y_m, ball_m
FROM canonical_positions JOIN ball_distances USING (game_id, frame_seq, player_id)
WHERE ball_m IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY game_id, frame_seq ORDER BY ball_m, player_id) = 1
