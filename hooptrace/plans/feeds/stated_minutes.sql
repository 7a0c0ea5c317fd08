SELECT game_id, player_id, count(*) OVER pair AS n_statements, sec
FROM minutes_played
WINDOW pair AS (PARTITION BY game_id, player_id)
QUALIFY row_number() OVER (pair ORDER BY received_at DESC, sec DESC NULLS LAST) = 1
