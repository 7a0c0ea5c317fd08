-- uses: live_moves
WITH fives AS (
    SELECT game_id, p.team_id, frame_seq,
           string_agg(player_id::VARCHAR, '-' ORDER BY player_id) AS lineup, sum(move_m) AS run_m
    FROM canonical_positions p LEFT JOIN live_moves USING (game_id, frame_seq, player_id)
    WHERE player_id > -1
    GROUP BY ALL
    HAVING count(*) = 5
),
islands AS (
    SELECT *,
           row_number() OVER (PARTITION BY game_id, team_id ORDER BY frame_seq)
           - row_number() OVER (PARTITION BY game_id, team_id, lineup ORDER BY frame_seq) AS island
    FROM fives
)
SELECT game_id, team_id,
       (row_number() OVER (PARTITION BY game_id, team_id ORDER BY min(frame_seq)))::INT AS stint_no,
       lineup, min(frame_seq) AS first_frame, max(frame_seq) AS last_frame, count(*) AS frames,
       coalesce(sum(run_m), 0) AS metres
FROM islands
GROUP BY game_id, team_id, lineup, island
