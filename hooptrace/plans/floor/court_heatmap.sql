-- uses: canonical_positions
SELECT player_id, floor(x_m)::INT AS cell_x, floor(y_m)::INT AS cell_y, count(*) AS frames,
       count(*) / sum(count(*)) OVER (PARTITION BY player_id) AS share
FROM canonical_positions
WHERE x_m BETWEEN 0 AND 94::DOUBLE * 0.3048 AND y_m BETWEEN 0 AND 50::DOUBLE * 0.3048
GROUP BY player_id, cell_x, cell_y
