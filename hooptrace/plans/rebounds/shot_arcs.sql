-- uses: shot_locations, canonical_positions
WITH high AS (
    SELECT *, frame_seq - row_number() OVER (PARTITION BY game_id ORDER BY frame_seq) AS island
    FROM canonical_positions
    WHERE player_id = -1 AND height_m > 3.05
),
timed AS (
    SELECT *, (frame_seq - min(frame_seq) OVER (PARTITION BY game_id, island)) / 25 AS t FROM high
),
flights AS (
    SELECT game_id, min(frame_seq) AS first_frame, max(frame_seq) AS last_frame,
           (covar_pop(height_m, t * t) * var_pop(t) - covar_pop(height_m, t) * covar_pop(t, t * t))
               / (var_pop(t * t) * var_pop(t) - pow(covar_pop(t, t * t), 2)) AS a,
           (covar_pop(height_m, t) - a * covar_pop(t, t * t)) / var_pop(t) AS b,
           avg(height_m) - a * avg(t * t) - b * avg(t) AS c,
           sqrt(pow(regr_slope(x_m, t), 2) + pow(regr_slope(y_m, t), 2)) AS floor_speed
    FROM timed
    GROUP BY game_id, island
    HAVING count(*) >= 5
)
SELECT s.game_id, s.eventnum, s.player_id, s.made, f.first_frame, f.last_frame,
       CASE WHEN a < -1 THEN c - b * b / (4 * a) END AS apex_m,
       CASE WHEN a < -1 THEN degrees(atan2(sqrt(b * b - 4 * a * (c - 3.05)), floor_speed))
       END AS entry_degrees
FROM shot_locations s
LEFT JOIN flights f ON f.game_id = s.game_id AND f.first_frame - s.frame_seq BETWEEN 1 AND 25
QUALIFY row_number() OVER (PARTITION BY s.game_id, s.eventnum ORDER BY f.first_frame) = 1
