-- uses: live_moves
WITH measured AS (
    SELECT game_id, player_id, frame_seq - back AS start_frame,
           (avg(speed) FILTER (back >= 10) - avg(speed) FILTER (back < 10)) / 0.4 AS acceleration
    FROM live_moves, range(20) AS offsets(back)
    GROUP BY ALL
    HAVING count(*) = 20
)
SELECT a.player_id, count(*) AS measured_frames,
       count(*) FILTER (a.acceleration >= 2 AND coalesce(b.acceleration, 0) < 2) AS accelerations,
       count(*) FILTER (a.acceleration <= -2 AND coalesce(b.acceleration, 0) > -2) AS decelerations,
       max(a.acceleration) AS max_acceleration, min(a.acceleration) AS min_acceleration
FROM measured a
LEFT JOIN measured b
  ON b.game_id = a.game_id AND b.player_id = a.player_id AND b.start_frame = a.start_frame - 1
GROUP BY ALL
