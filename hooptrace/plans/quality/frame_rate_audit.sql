WITH frames AS (
    SELECT game_id, frame_seq, epoch_us(min(captured_at)) AS taken, min(game_clock)::DOUBLE AS clock
    FROM moments
    GROUP BY ALL
)
SELECT a.game_id, count(*) AS steps,
       1e6 / nullif(avg(b.taken - a.taken), 0) AS camera_fps,
       1 / avg(a.clock - b.clock) FILTER (a.clock > b.clock) AS clock_fps,
       count(*) FILTER (abs((b.taken - a.taken) / 1e6 * 25 - 1) > 0.1) AS irregular_steps
FROM frames a JOIN frames b ON b.game_id = a.game_id AND b.frame_seq = a.frame_seq + 1
GROUP BY ALL
