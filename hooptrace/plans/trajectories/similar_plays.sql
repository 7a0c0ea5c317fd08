-- uses: canonical_positions
WITH paths AS (
    SELECT game_id, event_id, list([x_m, y_m] ORDER BY frame_seq) AS spots
    FROM canonical_positions
    WHERE player_id = -1 AND event_id IS NOT NULL
    GROUP BY ALL
    HAVING count(*) >= 25
),
shapes AS (
    SELECT game_id, event_id,
           flatten(
               list_transform(range(8), lambda i: spots[i * (len(spots) - 1) // 7 + 1])
           ) AS shape
    FROM paths
)
SELECT a.game_id, a.event_id,
       (row_number() OVER (
           PARTITION BY a.game_id, a.event_id
           ORDER BY list_distance(a.shape, b.shape), b.game_id, b.event_id
       ))::INT AS place,
       b.game_id AS other_game_id, b.event_id AS other_event_id,
       list_distance(a.shape, b.shape) AS distance
FROM shapes a JOIN shapes b ON (a.game_id, a.event_id) <> (b.game_id, b.event_id)
QUALIFY place <= 5
