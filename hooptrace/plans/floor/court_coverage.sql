SELECT player_id, period, count(*) AS n_rows, count(DISTINCT (floor(x_loc), floor(y_loc))) AS cells
FROM (
    SELECT *, unnest([strftime(make_timestamp(epoch_us(captured_at)), '%Y-%m'), 'season']) AS period
    FROM moments
)
WHERE player_id > -1 AND x_loc >= 0 AND x_loc < 94 AND y_loc >= 0 AND y_loc < 50
GROUP BY ALL
