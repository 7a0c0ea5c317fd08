-- uses: filter_shot_clock_present, filter_described_events
SELECT m.*
FROM filter_shot_clock_present m
SEMI JOIN filter_described_events e
  ON e.game_id = m.game_id AND e.eventnum = m.event_id AND e.player1_id = m.player_id
