-- uses: live_moves
WITH moves AS (
    SELECT live_moves.*, coalesce(conference, 'unknown') AS conference
    FROM live_moves LEFT JOIN teams USING (team_id)
)
SELECT CASE grouping(conference, team_id, player_id)
            WHEN 0 THEN 'player' WHEN 1 THEN 'team' WHEN 3 THEN 'conference' ELSE 'league'
       END AS level,
       conference, team_id, player_id,
       count(DISTINCT game_id) AS n_games, count(DISTINCT player_id) AS n_players,
       coalesce(sum(move_m) FILTER (speed < 2), 0) AS slow_m,
       coalesce(sum(move_m) FILTER (speed >= 2 AND speed < 8), 0) AS normal_m,
       coalesce(sum(move_m) FILTER (speed >= 8), 0) AS fast_m
FROM moves
GROUP BY ROLLUP (conference, team_id, player_id)
HAVING count(*) > 0
