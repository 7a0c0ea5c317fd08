-- uses: forward_moving_average
SELECT * FROM forward_moving_average WHERE smoothed_speed < 12
