SELECT * FROM play_by_play WHERE eventmsgtype = 4
