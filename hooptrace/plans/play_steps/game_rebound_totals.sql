-- uses: rebound_pairs, parse_rebound_counters
WITH nearest AS (
    SELECT DISTINCT game_id, event_id, player_id,
           CASE WHEN is_candidate THEN basket_m END AS reach_m
    FROM rebound_pairs
    QUALIFY rank() OVER (
        PARTITION BY game_id, event_id, player_id ORDER BY is_candidate DESC, ball_m
    ) = 1
)
SELECT n.game_id, n.player_id,
       max(offensive) AS offensive, max(defensive) AS defensive, max(reach_m) AS basket_m
FROM nearest n
JOIN parse_rebound_counters e
  ON e.game_id = n.game_id AND e.eventnum = n.event_id AND e.player1_id = n.player_id
GROUP BY ALL
