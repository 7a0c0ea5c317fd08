-- uses: canonical_positions
WITH samples AS (
    SELECT *, ceil(frame_seq / 6.25)::BIGINT AS sample_no,
           (sample_no * 6.25 - frame_seq)::DOUBLE AS part
    FROM canonical_positions
)
SELECT a.game_id, a.player_id, sample_no,
       a.x_m + coalesce(b.x_m - a.x_m, 0) * part AS x_m,
       a.y_m + coalesce(b.y_m - a.y_m, 0) * part AS y_m
FROM samples a
LEFT JOIN canonical_positions b
  ON b.game_id = a.game_id AND b.player_id = a.player_id AND b.frame_seq = a.frame_seq + 1
WHERE part = 0 OR part < 1 AND b.frame_seq IS NOT NULL
