-- uses: nearest_to_ball
WITH held AS (
    SELECT n.*, n.frame_seq - row_number() OVER (
        PARTITION BY n.game_id, n.player_id ORDER BY n.frame_seq
    ) AS island
    FROM nearest_to_ball n JOIN canonical_positions b USING (game_id, frame_seq)
    WHERE b.player_id = -1 AND b.height_m < 2.5 AND n.ball_m <= 1
),
carried AS (
    SELECT *, sqrt(pow(x_m - lag(x_m) OVER touch, 2) + pow(y_m - lag(y_m) OVER touch, 2)) AS step_m
    FROM held
    WINDOW touch AS (PARTITION BY game_id, player_id, island ORDER BY frame_seq)
)
SELECT game_id, min(frame_seq) AS first_frame, max(frame_seq) AS last_frame, player_id,
       arg_min(team_id, frame_seq) AS team_id, arg_min(x_m, frame_seq) AS x_m,
       arg_min(y_m, frame_seq) AS y_m, sum(step_m) AS carried_m
FROM carried
GROUP BY game_id, player_id, island
HAVING count(*) >= 5
