-- uses: ball_touches
WITH successive AS (
    SELECT t.*, lead(t) OVER (PARTITION BY game_id ORDER BY first_frame) AS later
    FROM ball_touches t
)
SELECT s.game_id, s.last_frame AS frame_seq, s.team_id, s.player_id AS passer_id,
       later.player_id AS receiver_id, (later.first_frame - s.last_frame) / 25 AS flight_sec,
       sqrt(pow(p.x_m - later.x_m, 2) + pow(p.y_m - later.y_m, 2)) AS length_m
FROM successive s
JOIN canonical_positions p
  ON p.game_id = s.game_id AND p.player_id = s.player_id AND p.frame_seq = s.last_frame
WHERE later.team_id = s.team_id AND later.player_id <> s.player_id
  AND later.first_frame - s.last_frame <= 50
  AND NOT EXISTS (
      SELECT 1 FROM canonical_positions b
      WHERE b.game_id = s.game_id AND b.player_id = -1 AND b.height_m >= 3
        AND b.frame_seq > s.last_frame AND b.frame_seq < s.later.first_frame
  )
