-- uses: latest_events
WITH actions AS (
    SELECT game_id, player1_id AS player_id, player1_team_id AS team_id, eventmsgtype AS kind,
           concat_ws(' ', homedescription, visitordescription) AS text
    FROM latest_events
    WHERE eventmsgtype BETWEEN 1 AND 6 AND player1_id > 0
),
usual_teams AS (
    SELECT game_id, player_id, team_id
    FROM actions WHERE team_id IS NOT NULL
    GROUP BY game_id, player_id, team_id
    QUALIFY row_number() OVER (PARTITION BY game_id, player_id ORDER BY count(*) DESC, team_id) = 1
),
counts AS (
    SELECT game_id, player_id,
           count(*) FILTER (kind IN (1, 2)) AS shots,
           count(*) FILTER (kind = 1) AS shots_made,
           count(*) FILTER (kind IN (1, 2) AND contains(text, '3PT')) AS threes,
           count(*) FILTER (kind = 1 AND contains(text, '3PT')) AS threes_made,
           count(*) FILTER (kind = 3) AS free_throws,
           count(*) FILTER (kind = 3 AND NOT contains(text, 'MISS')) AS free_throws_made,
           count(*) FILTER (kind = 4) AS rebound_events,
           count(*) FILTER (kind = 5) AS turnovers,
           count(*) FILTER (kind = 6) AS fouls
    FROM actions
    GROUP BY game_id, player_id
)
SELECT game_id, player_id, team_id, 2 * shots_made + threes_made + free_throws_made AS points,
       c.* EXCLUDE (game_id, player_id)
FROM counts c LEFT JOIN usual_teams USING (game_id, player_id)
