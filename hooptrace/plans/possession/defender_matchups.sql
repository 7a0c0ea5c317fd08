-- uses: ball_touches
WITH guarded AS (
    SELECT h.game_id, h.player_id AS holder_id, d.player_id AS defender_id,
           sqrt(pow(h.x_m - d.x_m, 2) + pow(h.y_m - d.y_m, 2)) AS gap
    FROM ball_touches t
    JOIN canonical_positions h
      ON h.game_id = t.game_id AND h.player_id = t.player_id
     AND h.frame_seq BETWEEN t.first_frame AND t.last_frame
    JOIN canonical_positions d
      ON d.game_id = h.game_id AND d.frame_seq = h.frame_seq
     AND d.player_id > -1 AND d.team_id <> h.team_id
    QUALIFY row_number() OVER (PARTITION BY h.game_id, h.frame_seq ORDER BY gap, d.player_id) = 1
)
SELECT holder_id, defender_id, count(*) AS frames, count(DISTINCT game_id) AS n_games,
       avg(gap) AS mean_gap_m, min(gap) AS min_gap_m,
       count(*) / sum(count(*)) OVER (PARTITION BY holder_id) AS share
FROM guarded
GROUP BY holder_id, defender_id
