-- uses: speed_runs
SELECT player_id,
       (row_number() OVER (
           PARTITION BY player_id ORDER BY frames DESC, game_id, quarter NULLS LAST, run_no
       ))::INT AS place,
       game_id, quarter, first_frame, last_frame, frames / 25 AS seconds, metres, top_speed
FROM speed_runs
WHERE speed_zone = 'fast'
QUALIFY place <= 3
