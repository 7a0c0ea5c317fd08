-- uses: game_distance
SELECT * FROM game_distance
