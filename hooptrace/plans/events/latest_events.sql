SELECT * FROM play_by_play
QUALIFY row_number() OVER (
    PARTITION BY game_id, eventnum
    ORDER BY received_at DESC, eventmsgtype NULLS LAST, quarter NULLS LAST,
             pctimestring NULLS LAST, homedescription NULLS LAST, visitordescription NULLS LAST,
             player1_id NULLS LAST, player1_team_id NULLS LAST
) = 1
