-- uses: rebound_locations
WITH outcomes AS (
    SELECT e.game_id,
           CASE WHEN coalesce(homedescription, '') = '' AND coalesce(visitordescription, '') = ''
                    THEN 'no_text'
                WHEN m.game_id IS NULL THEN 'no_actor_rows'
                WHEN m.top_shot_clock IS NULL THEN 'no_shot_clock'
                WHEN l.game_id IS NULL THEN 'no_ball'
                WHEN l.frame_seq IS NULL THEN 'no_candidate'
                ELSE 'located' END AS outcome
    FROM play_by_play e
    LEFT JOIN (
        SELECT game_id, event_id, player_id, max(shot_clock) AS top_shot_clock
        FROM moments
        GROUP BY ALL
    ) m ON m.game_id = e.game_id AND m.event_id = e.eventnum AND m.player_id = e.player1_id
    LEFT JOIN rebound_locations l
      ON l.game_id = e.game_id AND l.event_id = e.eventnum AND l.player_id = e.player1_id
    WHERE eventmsgtype = 4
)
SELECT game_id, outcome, count(*) AS n_rebounds,
       count(*) / sum(count(*)) OVER (PARTITION BY game_id) AS share
FROM outcomes
GROUP BY game_id, outcome
