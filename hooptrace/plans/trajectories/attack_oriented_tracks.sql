-- uses: shot_locations, canonical_positions
WITH sided AS (
    SELECT p.*, CASE WHEN g.home_team_id <> g.visitor_team_id
                      AND p.team_id IN (g.home_team_id, g.visitor_team_id)
                     THEN (p.team_id = g.home_team_id) = (p.quarter <= 2) END AS as_home_starts
    FROM canonical_positions p LEFT JOIN games g USING (game_id)
    WHERE p.player_id > -1
),
votes AS (
    SELECT game_id,
           count(*) FILTER (as_home_starts = (s.x_m > 14.325)) AS home_starts_right,
           count(*) FILTER (as_home_starts <> (s.x_m > 14.325)) AS home_starts_left
    FROM shot_locations s JOIN sided USING (game_id, frame_seq, player_id)
    GROUP BY game_id
),
directed AS (
    SELECT p.*, CASE WHEN home_starts_right <> home_starts_left
                     THEN as_home_starts = (home_starts_right > home_starts_left) END AS rightwards
    FROM sided p LEFT JOIN votes USING (game_id)
),
turned AS (
    SELECT game_id, frame_seq, player_id, team_id, quarter,
           CASE rightwards WHEN true THEN 'right' WHEN false THEN 'left' END AS attacks,
           CASE rightwards WHEN true THEN 28.65 - x_m WHEN false THEN x_m END AS x_m,
           CASE rightwards WHEN true THEN 15.24 - y_m WHEN false THEN y_m END AS y_m
    FROM directed
)
SELECT *, sqrt(pow(x_m - 1.65, 2) + pow(y_m - 7.62, 2)) AS target_m FROM turned
