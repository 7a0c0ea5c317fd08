SELECT game_id, to_timestamp(60 * floor(epoch_us(captured_at) / 60e6)) AS window_start,
       count(*) AS n_rows, count(*) FILTER (player_id = -1) AS ball_rows,
       count(*) FILTER (x_loc IS NULL OR y_loc IS NULL) AS no_position,
       count(*) FILTER (shot_clock IS NULL) AS no_shot_clock,
       count(*) FILTER (delay > 60) AS late_rows, max(delay) AS max_delay_sec
FROM (SELECT *, (epoch_us(received_at) - epoch_us(captured_at)) / 1e6 AS delay FROM moments)
GROUP BY ALL
