-- uses: rebound_locations
SELECT player_id, located, unlocated, game_id, event_id, x_m, y_m, basket_m
FROM (
    SELECT player_id, count(frame_seq) AS located, count(*) - count(frame_seq) AS unlocated
    FROM rebound_locations
    GROUP BY ALL
)
LEFT JOIN (
    SELECT * FROM rebound_locations
    WHERE frame_seq IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY basket_m DESC, game_id, event_id) = 1
) USING (player_id)
