-- uses: canonical_positions, latest_events
WITH shown AS (
    SELECT c.game_id, c.event_id, c.frame_seq, p.player_id,
           sqrt(pow(x_m - lag(x_m) OVER track, 2) + pow(y_m - lag(y_m) OVER track, 2)) AS step_m
    FROM (SELECT DISTINCT game_id, event_id, frame_seq FROM moments WHERE event_id IS NOT NULL) c
    JOIN canonical_positions p USING (game_id, frame_seq)
    WINDOW track AS (PARTITION BY c.game_id, c.event_id, p.player_id ORDER BY c.frame_seq)
)
SELECT s.game_id, s.event_id,
       coalesce(nullif(e.homedescription, ''), nullif(e.visitordescription, '')) AS description,
       count(DISTINCT frame_seq) AS frames, count(*) AS positions,
       min(frame_seq) AS first_frame, max(frame_seq) AS last_frame,
       coalesce(list_sort(list(DISTINCT player_id) FILTER (player_id > -1)), []) AS player_ids,
       coalesce(sum(step_m) FILTER (player_id = -1), 0) AS ball_path_m
FROM shown s LEFT JOIN latest_events e ON e.game_id = s.game_id AND e.eventnum = s.event_id
GROUP BY s.game_id, s.event_id, description
