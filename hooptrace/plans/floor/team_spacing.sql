-- uses: ball_touches
-- A side of the hull joins two spots with no spot to its right and none beyond its ends.
WITH members AS (
    SELECT game_id, frame_seq, team_id, x_m AS x, y_m AS y,
           sqrt(pow(x - avg(x) OVER five, 2) + pow(y - avg(y) OVER five, 2)) AS from_middle
    FROM canonical_positions
    WHERE player_id > -1
    WINDOW five AS (PARTITION BY game_id, frame_seq, team_id)
    QUALIFY count(*) OVER five = 5
),
sides AS (
    SELECT game_id, frame_seq, team_id, (a.x * b.y - a.y * b.x) / 2 AS swept
    FROM members a
    JOIN members b USING (game_id, frame_seq, team_id)
    JOIN members c USING (game_id, frame_seq, team_id)
    GROUP BY game_id, frame_seq, team_id, a.x, a.y, b.x, b.y
    HAVING bool_and(
        (b.x - a.x) * (c.y - a.y) > (b.y - a.y) * (c.x - a.x)
        OR (b.x - a.x) * (c.y - a.y) = (b.y - a.y) * (c.x - a.x)
           AND (a.x - c.x) * (b.x - c.x) + (a.y - c.y) * (b.y - c.y) <= 0
    )
),
formations AS (
    SELECT *
    FROM (SELECT game_id, frame_seq, team_id, sum(swept) AS area FROM sides GROUP BY ALL)
    JOIN (SELECT game_id, frame_seq, team_id, avg(from_middle) AS spread FROM members GROUP BY ALL)
    USING (game_id, frame_seq, team_id)
)
SELECT f.game_id, f.team_id,
       CASE WHEN t.team_id = f.team_id THEN 'offence'
            WHEN t.team_id <> f.team_id THEN 'defence' ELSE 'loose' END AS phase,
       count(*) AS frames, avg(area) AS mean_area_m2, max(area) AS max_area_m2,
       avg(spread) AS mean_spread_m
FROM formations f
LEFT JOIN ball_touches t
  ON t.game_id = f.game_id AND f.frame_seq BETWEEN t.first_frame AND t.last_frame
GROUP BY ALL
