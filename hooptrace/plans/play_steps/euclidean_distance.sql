WITH ball AS (
    SELECT * FROM moments WHERE player_id = -1
    QUALIFY row_number() OVER (
        PARTITION BY game_id, frame_seq
        ORDER BY received_at DESC, x_loc NULLS LAST, y_loc NULLS LAST
    ) = 1
)
SELECT p.game_id, p.frame_seq, p.event_id, p.player_id,
       CASE WHEN b.player_id IS NOT NULL THEN sqrt(
           coalesce(pow(p.x_loc::DOUBLE * 0.3048 - b.x_loc::DOUBLE * 0.3048, 2), 0)
           + coalesce(pow(p.y_loc::DOUBLE * 0.3048 - b.y_loc::DOUBLE * 0.3048, 2), 0)
       ) END AS ball_m
FROM moments p
LEFT JOIN ball b ON b.game_id = p.game_id AND b.frame_seq = p.frame_seq
WHERE p.player_id > -1
