WITH row_counts AS (
    SELECT game_id, count(*) AS n_rows, count(*) - count(DISTINCT m) AS repeated_rows,
           count(*) FILTER (x_loc IS NULL OR y_loc IS NULL) AS no_position,
           count(*) FILTER (x_loc < 0 OR x_loc > 94 OR y_loc < 0 OR y_loc > 50) AS off_court,
           count(*) FILTER (shot_clock IS NULL) AS no_shot_clock,
           count(*) FILTER (epoch_us(received_at) - epoch_us(captured_at) > 60000000) AS late_rows
    FROM moments m
    GROUP BY game_id
),
frame_counts AS (
    SELECT game_id, count(*) AS frames, count(*) FILTER (balls = 0) AS no_ball_frames,
           count(*) FILTER (people < 10) AS short_frames,
           count(*) FILTER (clips > 1) AS shared_frames
    FROM (
        SELECT game_id, frame_seq, count(*) FILTER (player_id = -1) AS balls,
               count(DISTINCT player_id) FILTER (player_id > -1) AS people,
               count(DISTINCT event_id) AS clips
        FROM moments
        GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT game_id, game_date IS NOT NULL AS scheduled,
       coalesce(n_rows, 0) AS n_rows, coalesce(repeated_rows, 0) AS repeated_rows,
       coalesce(no_position, 0) AS no_position, coalesce(off_court, 0) AS off_court,
       coalesce(no_shot_clock, 0) AS no_shot_clock, coalesce(late_rows, 0) AS late_rows,
       coalesce(frames, 0) AS frames, coalesce(no_ball_frames, 0) AS no_ball_frames,
       coalesce(short_frames, 0) AS short_frames, coalesce(shared_frames, 0) AS shared_frames
FROM row_counts JOIN frame_counts USING (game_id) FULL JOIN games USING (game_id)
