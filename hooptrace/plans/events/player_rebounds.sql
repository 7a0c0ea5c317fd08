-- uses: latest_events
SELECT game_id, eventnum, player1_id AS player_id,
       try_cast(regexp_extract(description, 'Off:([0-9]+)', 1) AS INT) AS off_total,
       try_cast(regexp_extract(description, 'Def:([0-9]+)', 1) AS INT) AS def_total
FROM (
    SELECT *, coalesce(nullif(homedescription, ''), nullif(visitordescription, '')) AS description
    FROM latest_events
)
WHERE eventmsgtype = 4 AND player1_id > 0
