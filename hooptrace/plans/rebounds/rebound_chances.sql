-- uses: rebound_locations, canonical_positions, ball_distances
WITH contenders AS (
    SELECT p.player_id, p.player_id = l.player_id AS wins,
           bool_or(p.team_id <> taker.team_id) OVER (
               PARTITION BY l.game_id, l.event_id, l.player_id
           ) AS contested
    FROM rebound_locations l
    JOIN canonical_positions taker USING (game_id, frame_seq, player_id)
    JOIN (
        SELECT *
        FROM canonical_positions JOIN ball_distances USING (game_id, frame_seq, player_id)
    ) p USING (game_id, frame_seq)
    WHERE p.ball_m IS NOT NULL AND (p.ball_m <= 1.5 OR p.player_id = l.player_id)
)
SELECT player_id, count(*) AS chances, count(*) FILTER (wins) AS won,
       count(*) FILTER (wins AND contested) AS contested_won, won / chances AS win_rate
FROM contenders
GROUP BY player_id
