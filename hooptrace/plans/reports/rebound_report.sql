-- uses: season_rebound_totals
SELECT * REPLACE (round(dist_farthest_rebound::DOUBLE, 2)::FLOAT AS dist_farthest_rebound)
FROM season_rebound_totals
