SELECT game_id, eventnum,
       coalesce(nullif(homedescription, ''), nullif(visitordescription, '')) AS description
FROM play_by_play
