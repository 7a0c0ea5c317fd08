-- uses: rebound_locations
WITH RECURSIVE points AS (
    SELECT game_id, event_id, player_id,
           row_number() OVER (ORDER BY player_id, game_id, event_id) AS id,
           CASE WHEN x_m > 14.325 THEN 28.65 - x_m ELSE x_m END AS x,
           CASE WHEN x_m > 14.325 THEN 15.24 - y_m ELSE y_m END AS y
    FROM rebound_locations
    WHERE x_m IS NOT NULL AND y_m IS NOT NULL
),
near AS (
    SELECT a.id, b.id AS other, sqrt(pow(a.x - b.x, 2) + pow(a.y - b.y, 2)) AS gap
    FROM points a JOIN points b USING (player_id)
    WHERE gap <= 1.5
),
cores AS (SELECT id FROM near GROUP BY id HAVING count(*) >= 3),
reached AS (
    SELECT id, id AS other FROM cores
    UNION
    SELECT r.id, n.other
    FROM reached r JOIN near n ON n.id = r.other JOIN cores c ON c.id = n.other
),
zones AS (
    SELECT id, dense_rank() OVER (PARTITION BY player_id ORDER BY min(other)) AS zone_no
    FROM reached JOIN points USING (id)
    GROUP BY id, player_id
),
joined AS (
    SELECT n.id, z.zone_no
    FROM near n JOIN zones z ON z.id = n.other
    QUALIFY row_number() OVER (PARTITION BY n.id ORDER BY gap, other) = 1
)
SELECT game_id, event_id, player_id, x AS folded_x_m, y AS folded_y_m,
       id IN (SELECT id FROM cores) AS is_core, zone_no::INT AS zone_no
FROM points LEFT JOIN joined USING (id)
