-- uses: join_zone_totals
SELECT * REPLACE (round(total_distance, 2) AS total_distance) FROM join_zone_totals
