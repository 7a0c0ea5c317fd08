-- uses: rebound_report, stream_rebound_totals
WITH scored AS (
    SELECT player_id, coalesce(sum(offensive), 0) + coalesce(sum(defensive), 0) AS total
    FROM stream_rebound_totals
    GROUP BY ALL
)
SELECT player_id, coalesce(total, 0)::BIGINT AS logged,
       coalesce(nb_offensive_rebounds, 0) + coalesce(nb_defensive_rebounds, 0) AS reported,
       logged - reported AS shortfall, reported / nullif(logged, 0) AS coverage
FROM scored FULL JOIN rebound_report USING (player_id)
