-- uses: latest_events, event_clock_seconds, canonical_positions
SELECT e.game_id, e.eventnum, clock_seconds, b.frame_seq, b.game_clock, b.x_m, b.y_m,
       b.event_id AS clip_event_id
FROM latest_events e
LEFT JOIN (SELECT DISTINCT pctimestring, clock_seconds FROM event_clock_seconds)
  USING (pctimestring)
LEFT JOIN (SELECT * FROM canonical_positions WHERE player_id = -1) b
  ON b.game_id = e.game_id AND b.quarter = e.quarter
 AND abs(b.game_clock::DOUBLE - clock_seconds) <= 1
QUALIFY row_number() OVER (
    PARTITION BY e.game_id, e.eventnum
    ORDER BY abs(b.game_clock::DOUBLE - clock_seconds), b.frame_seq
) = 1
