-- uses: join_event_actor, select_ball
WITH numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS id FROM join_event_actor),
nearest AS (
    SELECT m.id, min({
        'gap': sqrt(coalesce(pow(m.x_m - b.x_m, 2), 0) + coalesce(pow(m.y_m - b.y_m, 2), 0)),
        'has_x': b.x_m IS NOT NULL, 'x': b.x_m, 'has_y': b.y_m IS NOT NULL, 'y': b.y_m
    }) AS ball
    FROM numbered m JOIN select_ball b USING (game_id, event_id, game_clock)
    GROUP BY m.id
)
SELECT numbered.* EXCLUDE (id), ball.x AS ball_x_m, ball.y AS ball_y_m, ball.gap AS ball_m
FROM numbered LEFT JOIN nearest USING (id)
