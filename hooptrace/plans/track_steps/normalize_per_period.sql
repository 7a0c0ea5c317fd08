-- uses: join_minutes_played
SELECT *, metres * 12 / nullif(sec * (1 / 60)::FLOAT, 0)::DOUBLE AS rate FROM join_minutes_played
