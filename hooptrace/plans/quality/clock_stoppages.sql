WITH used AS (SELECT * FROM moments WHERE quarter IS NOT NULL AND game_clock IS NOT NULL),
clocks AS (SELECT game_id, quarter, frame_seq, min(game_clock) AS clock FROM used GROUP BY ALL),
islands AS (
    SELECT *, frame_seq - row_number() OVER (
        PARTITION BY game_id, quarter, clock ORDER BY frame_seq
    ) AS island
    FROM clocks
)
SELECT game_id, quarter, min(frame_seq) AS first_frame, max(frame_seq) AS last_frame,
       clock AS game_clock, (last_frame - first_frame) / 25 AS seconds,
       count(DISTINCT event_id) AS n_events,
       count(DISTINCT player_id) FILTER (player_id > -1) AS n_players
FROM islands JOIN used USING (game_id, quarter, frame_seq)
GROUP BY game_id, quarter, clock, island
HAVING last_frame > first_frame
