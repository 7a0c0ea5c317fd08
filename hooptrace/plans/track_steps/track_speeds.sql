-- uses: track_steps
SELECT *, CASE WHEN count(*) OVER ten = 10 THEN avg(speed) OVER ten END AS smoothed_speed
FROM (SELECT *, step_m / 0.04::FLOAT::DOUBLE AS speed FROM track_steps WHERE NOT stopped)
WINDOW ten AS (
    PARTITION BY game_id, quarter, player_id ORDER BY place
    ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING
)
