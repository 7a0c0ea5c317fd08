-- uses: player_rebounds
SELECT game_id, player_id, count(*) AS rebound_events,
       max(off_total) AS offensive, max(def_total) AS defensive
FROM player_rebounds
GROUP BY ALL
