-- uses: latest_events
WITH sequels AS (
    SELECT e.*, lead(e) OVER game AS one, lead(e, 2) OVER game AS two
    FROM latest_events e
    WHERE eventmsgtype IN (1, 2, 3, 4, 5, 13)
    WINDOW game AS (PARTITION BY game_id ORDER BY eventnum)
)
SELECT game_id, eventnum,
       CASE WHEN one.eventmsgtype = 4 THEN one.eventnum END AS rebound_eventnum,
       CASE WHEN one.eventmsgtype = 4 THEN one.player1_id END AS rebounder_id,
       CASE WHEN rebound_eventnum IS NULL THEN 'none'
            WHEN player1_team_id IS NULL OR one.player1_team_id IS NULL THEN 'unknown'
            WHEN player1_team_id = one.player1_team_id THEN 'offensive'
            ELSE 'defensive' END AS kind,
       coalesce(
           kind = 'offensive' AND two.eventmsgtype = 1 AND two.player1_team_id = player1_team_id,
           false
       ) AS converted
FROM sequels
WHERE eventmsgtype = 2
