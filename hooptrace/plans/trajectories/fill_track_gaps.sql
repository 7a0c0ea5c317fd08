-- uses: track_neighbours
SELECT game_id, quarter, player_id, frame_seq + step AS frame_seq,
       x_m + (later.x_m - x_m) * step / span AS x_m, y_m + (later.y_m - y_m) * step / span AS y_m,
       (span - 1)::INT AS gap_frames
FROM (SELECT *, later.frame_seq - frame_seq AS span FROM track_neighbours)
JOIN range(1, 11) AS steps(step) ON step < span
WHERE span <= 11
