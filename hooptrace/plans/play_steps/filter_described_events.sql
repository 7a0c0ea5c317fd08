SELECT game_id, eventnum, player1_id,
       coalesce(nullif(homedescription, ''), nullif(visitordescription, '')) AS description
FROM play_by_play
WHERE eventmsgtype = 4 AND description IS NOT NULL
