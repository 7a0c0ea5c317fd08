-- uses: join_event_actor
SELECT game_id, event_id, player_id, count(DISTINCT frame_seq) AS frames,
       min(frame_seq) AS first_frame, max(frame_seq) AS last_frame,
       max(shot_clock) AS top_shot_clock
FROM join_event_actor
GROUP BY ALL
