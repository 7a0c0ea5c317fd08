-- uses: miss_rebound_pairs, shot_locations, rebound_locations
SELECT (2 * floor(s.basket_m / 2))::BIGINT AS range_from_m, count(*) AS misses,
       count(*) FILTER (kind = 'offensive') AS offensive, avg(l.basket_m) AS mean_rebound_m,
       quantile_cont(l.basket_m, 0.5) AS median_rebound_m,
       quantile_cont(l.basket_m, 0.9) AS p90_rebound_m
FROM miss_rebound_pairs m
JOIN shot_locations s USING (game_id, eventnum)
JOIN rebound_locations l
  ON l.game_id = m.game_id AND l.event_id = m.rebound_eventnum AND l.player_id = m.rebounder_id
WHERE l.frame_seq IS NOT NULL
GROUP BY ALL
