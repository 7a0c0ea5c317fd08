SELECT * FROM moments WHERE player_id > -1
