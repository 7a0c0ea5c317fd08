-- uses: live_moves
WITH zoned AS (
    SELECT *, CASE WHEN avg(speed) OVER ten < 2 THEN 'slow'
                   WHEN avg(speed) OVER ten < 8 THEN 'normal' ELSE 'fast' END AS speed_zone
    FROM live_moves
    WINDOW ten AS (
        PARTITION BY game_id, player_id ORDER BY frame_seq
        RANGE BETWEEN CURRENT ROW AND 9 FOLLOWING
    )
    QUALIFY count(*) OVER ten = 10
),
islands AS (
    SELECT *, frame_seq - row_number() OVER (
        PARTITION BY game_id, player_id, speed_zone ORDER BY frame_seq
    ) AS island
    FROM zoned
),
runs AS (
    SELECT game_id, player_id, speed_zone, island, count(*) AS frames, sum(move_m) AS run_m
    FROM islands
    GROUP BY ALL
)
SELECT player_id, speed_zone, sum(frames) / 25 AS seconds, sum(run_m) AS metres,
       count(*) FILTER (frames >= 25) AS sustained_runs, max(frames) / 25 AS longest_run_seconds
FROM runs
GROUP BY ALL
