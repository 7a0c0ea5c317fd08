-- uses: normalize_per_period
SELECT player_id, try_cast(trunc(avg(rate)) AS BIGINT) AS distance
FROM normalize_per_period
GROUP BY ALL
