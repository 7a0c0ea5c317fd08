-- uses: forward_moving_average
SELECT * REPLACE (coalesce(smoothed_speed, 0) AS smoothed_speed) FROM forward_moving_average
