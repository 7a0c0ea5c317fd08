SELECT game_id, player_id, sec, sec * (1 / 60)::FLOAT AS minutes FROM minutes_played
