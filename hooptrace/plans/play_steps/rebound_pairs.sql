-- uses: join_event_actor, select_ball
-- Every row of a rebounder with every ball row of the same clip and game clock.
WITH numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS id FROM join_event_actor)
SELECT p.*,
       sqrt(coalesce(pow(p.x_m - b.x_m, 2), 0) + coalesce(pow(p.y_m - b.y_m, 2), 0)) AS ball_m,
       sqrt(coalesce(least(pow(p.x_m - 1.65, 2), pow(p.x_m - 27, 2)), 0)
          + coalesce(pow(p.y_m - 7.62, 2), 0)) AS basket_m,
       shot_clock = 24 OR coalesce(
           shot_clock > lag(shot_clock) OVER play AND shot_clock > lead(shot_clock) OVER play, false
       ) AS is_candidate
FROM numbered p JOIN select_ball b USING (game_id, event_id, game_clock)
WINDOW play AS (
    PARTITION BY game_id, event_id, player_id ORDER BY game_clock DESC, frame_seq, shot_clock
)
