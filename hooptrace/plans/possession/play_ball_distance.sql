-- uses: canonical_positions, ball_distances
SELECT game_id, event_id, player_id, count(*) AS frames, min(ball_m) AS min_ball_m,
       avg(ball_m) AS mean_ball_m, first(frame_seq ORDER BY ball_m, frame_seq) AS closest_frame
FROM canonical_positions JOIN ball_distances USING (game_id, frame_seq, player_id)
WHERE event_id IS NOT NULL AND ball_m IS NOT NULL
GROUP BY ALL
