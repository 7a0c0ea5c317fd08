-- uses: team_possessions, ball_touches, shot_locations, latest_events
WITH baskets AS (
    SELECT s.game_id, s.team_id, s.frame_seq,
           if(contains(concat_ws(' ', homedescription, visitordescription), '3PT'), 3, 2) AS worth
    FROM shot_locations s JOIN latest_events USING (game_id, eventnum)
    WHERE s.made
),
held AS (
    SELECT game_id, player_id, unnest(range(first_frame, last_frame + 1)) AS frame_seq
    FROM ball_touches
)
SELECT h.game_id, h.frame_seq, p.possession_no::INT AS possession_no, h.player_id,
       coalesce(sum(b.worth), 0)::BIGINT AS points, h.game_id % 3 = 0 AS held_out
FROM held h
JOIN team_possessions p
  ON p.game_id = h.game_id AND h.frame_seq BETWEEN p.first_frame AND p.last_frame
LEFT JOIN baskets b
  ON b.game_id = p.game_id AND b.team_id = p.team_id
 AND b.frame_seq BETWEEN h.frame_seq AND p.last_frame
GROUP BY h.game_id, h.frame_seq, p.possession_no, h.player_id
