-- uses: rebound_pairs
WITH catches AS (
    SELECT * FROM rebound_pairs
    WHERE is_candidate
    QUALIFY row_number() OVER (
        PARTITION BY game_id, event_id, player_id
        ORDER BY ball_m, basket_m DESC, frame_seq, x_m NULLS LAST, y_m NULLS LAST
    ) = 1
)
SELECT game_id, event_id, player_id, frame_seq, x_m, y_m, ball_m, basket_m
FROM (SELECT DISTINCT game_id, event_id, player_id FROM rebound_pairs)
LEFT JOIN catches USING (game_id, event_id, player_id)
