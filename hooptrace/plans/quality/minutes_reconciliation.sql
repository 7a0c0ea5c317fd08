-- uses: stated_minutes
WITH tracked AS (
    SELECT game_id, player_id,
           count(*) FILTER (quarter IS NOT NULL AND game_clock IS NOT NULL) AS ticks
    FROM (SELECT DISTINCT game_id, player_id, quarter, game_clock FROM moments WHERE player_id > -1)
    GROUP BY ALL
)
SELECT game_id, player_id, coalesce(ticks, 0) AS clock_ticks, clock_ticks / 25 AS tracked_sec,
       sec AS stated_sec, coalesce(n_statements, 0) AS statements,
       CASE WHEN clock_ticks = 0 AND coalesce(sec, 0) <= 0 THEN 'unused'
            WHEN clock_ticks = 0 THEN 'untracked'
            WHEN coalesce(sec, 0) <= 0 THEN 'no_minutes'
            WHEN abs(clock_ticks - 25 * sec::DOUBLE) <= 25 THEN 'match'
            ELSE 'differs' END AS status
FROM tracked FULL JOIN stated_minutes USING (game_id, player_id)
