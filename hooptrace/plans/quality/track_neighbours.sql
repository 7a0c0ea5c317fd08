-- uses: canonical_positions
-- Every position with the next one of the same player and quarter, however much later it is.
SELECT p.*, lead(p) OVER (PARTITION BY game_id, quarter, player_id ORDER BY frame_seq) AS later
FROM canonical_positions p
