-- uses: ball_touches
WITH marked AS (
    SELECT *, coalesce(
        team_id <> lag(team_id) OVER game OR first_frame - lag(last_frame) OVER game > 125, true
    ) AS gains_ball
    FROM ball_touches
    WINDOW game AS (PARTITION BY game_id ORDER BY first_frame)
),
numbered AS (
    SELECT *, count(*) FILTER (gains_ball) OVER (
        PARTITION BY game_id ORDER BY first_frame
    ) AS possession_no
    FROM marked
)
SELECT game_id, possession_no, team_id,
       min(first_frame) AS first_frame, max(last_frame) AS last_frame,
       count(*) AS touches, count(DISTINCT player_id) AS handlers,
       sum(last_frame - first_frame + 1) / 25 AS held_seconds, sum(carried_m) AS carried_m
FROM numbered
GROUP BY game_id, possession_no, team_id
