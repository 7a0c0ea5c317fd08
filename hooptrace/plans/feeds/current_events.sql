-- uses: latest_events
SELECT *
FROM latest_events
JOIN (
    SELECT game_id, eventnum, count(*) AS versions
    FROM (SELECT DISTINCT * FROM play_by_play)
    GROUP BY ALL
) USING (game_id, eventnum)
