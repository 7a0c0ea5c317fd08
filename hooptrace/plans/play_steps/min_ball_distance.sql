-- uses: rebound_pairs
SELECT game_id, event_id, player_id, min(ball_m) FILTER (is_candidate) AS min_ball_m
FROM rebound_pairs
GROUP BY ALL
