-- uses: pass_list
SELECT team_id, passer_id, receiver_id, count(*) AS passes, count(DISTINCT game_id) AS n_games,
       avg(flight_sec) AS mean_flight_sec, avg(length_m) AS mean_length_m
FROM pass_list
GROUP BY ALL
