-- uses: rebound_pairs
SELECT game_id, event_id, player_id, frame_seq, game_clock, shot_clock,
       count(*) AS ball_rows, bool_or(is_candidate) AS is_candidate
FROM rebound_pairs
GROUP BY id, game_id, event_id, player_id, frame_seq, game_clock, shot_clock
