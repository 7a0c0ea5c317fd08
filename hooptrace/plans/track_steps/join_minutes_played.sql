-- uses: game_distance
SELECT game_id, player_id, metres, sec
FROM game_distance JOIN minutes_played USING (game_id, player_id)
