-- uses: lined_up_reports
WITH profiles AS (
    SELECT player_id, player_name, listed_role, distance,
           fast_m / nullif(slow_m + normal_m + fast_m, 0) AS fast_share,
           coalesce(nb_offensive_rebounds, 0)
               + coalesce(nb_defensive_rebounds, 0) AS total_rebounds,
           dist_farthest_rebound
    FROM lined_up_reports LEFT JOIN players USING (player_id)
)
SELECT p.*,
       CASE WHEN p.distance IS NOT NULL THEN (
           SELECT 1 + count(*) FROM profiles o
           WHERE o.listed_role IS NOT DISTINCT FROM p.listed_role AND o.distance > p.distance
       ) END::INT AS distance_rank,
       (
           SELECT 1 + count(*) FROM profiles o
           WHERE o.listed_role IS NOT DISTINCT FROM p.listed_role
             AND o.total_rebounds > p.total_rebounds
       )::INT AS rebound_rank
FROM profiles p
