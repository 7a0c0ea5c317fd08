-- uses: game_rebound_totals
SELECT player_id,
       sum(offensive)::BIGINT AS nb_offensive_rebounds,
       sum(defensive)::BIGINT AS nb_defensive_rebounds,
       max(basket_m)::FLOAT AS dist_farthest_rebound
FROM game_rebound_totals
GROUP BY ALL
