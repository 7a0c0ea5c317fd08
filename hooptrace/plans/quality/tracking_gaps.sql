-- uses: track_neighbours
SELECT game_id, player_id, frame_seq AS frame_before, quarter, later.frame_seq AS frame_after,
       game_clock::DOUBLE - later.game_clock::DOUBLE AS clock_lost,
       sqrt(pow(x_m - later.x_m, 2) + pow(y_m - later.y_m, 2)) AS jump_m,
       (
           SELECT count(*) FROM (SELECT DISTINCT game_id, frame_seq FROM canonical_positions) seen
           WHERE seen.game_id = t.game_id
             AND seen.frame_seq > t.frame_seq AND seen.frame_seq < t.later.frame_seq
       ) AS frames_seen
FROM track_neighbours t
WHERE later.frame_seq - frame_seq > 1
