-- uses: latest_events, ball_touches, canonical_positions
WITH releases AS (
    SELECT e.game_id, e.eventnum, e.eventmsgtype = 1 AS made, max(t.last_frame) AS frame_seq,
           t.player_id
    FROM latest_events e
    JOIN ball_touches t ON t.game_id = e.game_id AND t.player_id = e.player1_id
    SEMI JOIN moments m
      ON m.game_id = e.game_id AND m.event_id = e.eventnum AND m.frame_seq = t.last_frame
    WHERE e.eventmsgtype IN (1, 2)
    GROUP BY ALL
)
SELECT r.*, s.team_id, s.x_m, s.y_m,
       sqrt(least(pow(s.x_m - 1.65, 2), pow(s.x_m - 27, 2)) + pow(s.y_m - 7.62, 2)) AS basket_m,
       (
           SELECT min(sqrt(pow(d.x_m - s.x_m, 2) + pow(d.y_m - s.y_m, 2)))
           FROM canonical_positions d
           WHERE d.game_id = s.game_id AND d.frame_seq = s.frame_seq
             AND d.player_id > -1 AND d.team_id <> s.team_id
       ) AS defender_m
FROM releases r JOIN canonical_positions s USING (game_id, frame_seq, player_id)
