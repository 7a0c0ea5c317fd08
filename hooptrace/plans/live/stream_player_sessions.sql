WITH pauses AS (
    SELECT *, epoch_us(captured_at) - lag(epoch_us(captured_at)) OVER (
        PARTITION BY game_id, player_id ORDER BY captured_at
    ) AS pause_us
    FROM moments
    WHERE player_id > -1
),
numbered AS (
    SELECT *, count(*) FILTER (pause_us > 1500000) OVER (
        PARTITION BY game_id, player_id ORDER BY captured_at
    ) AS session_no
    FROM pauses
)
SELECT game_id, player_id, min(captured_at) AS first_seen, max(captured_at) AS last_seen,
       min(frame_seq) AS first_frame, max(frame_seq) AS last_frame, count(*) AS n_rows
FROM numbered
GROUP BY game_id, player_id, session_no
