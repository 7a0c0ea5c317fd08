-- uses: gate_stopped_clock
SELECT game_id, player_id, count(*) AS n_rows, sum(step_m) AS metres
FROM gate_stopped_clock
GROUP BY ALL
