-- uses: smoothed_speed_frames
WITH islands AS (
    SELECT *, row_no - row_number() OVER (
        PARTITION BY game_id, quarter, player_id, speed_zone ORDER BY row_no
    ) AS island
    FROM smoothed_speed_frames
)
SELECT game_id, quarter, player_id, row_number() OVER track AS run_no, speed_zone,
       arg_min(frame_seq, row_no) AS first_frame, arg_max(frame_seq, row_no) AS last_frame,
       count(*) AS frames, sum(step_m) AS metres, max(smoothed_speed) AS top_speed,
       lead(island) OVER track IS NOT NULL AS counted
FROM islands
GROUP BY game_id, quarter, player_id, speed_zone, island
WINDOW track AS (PARTITION BY game_id, quarter, player_id ORDER BY min(row_no))
