-- uses: filter_shot_clock_present
SELECT game_id, event_id, game_clock, x_m, y_m FROM filter_shot_clock_present WHERE player_id = -1
