-- uses: player_rebounds
WITH rises AS (
    SELECT r.*,
           r.off_total::BIGINT - coalesce(earlier.off_total, 0) AS off_rise,
           r.def_total::BIGINT - coalesce(earlier.def_total, 0) AS def_rise
    FROM player_rebounds r
    ASOF LEFT JOIN (
        SELECT * FROM player_rebounds WHERE off_total IS NOT NULL AND def_total IS NOT NULL
    ) earlier
      ON earlier.game_id = r.game_id AND earlier.player_id = r.player_id
     AND r.eventnum > earlier.eventnum
)
SELECT game_id, eventnum, player_id, off_total, def_total,
       CASE WHEN off_total IS NULL OR def_total IS NULL THEN 'unparsed'
            WHEN off_rise = 1 AND def_rise = 0 THEN 'offensive'
            WHEN off_rise = 0 AND def_rise = 1 THEN 'defensive'
            WHEN off_rise >= 0 AND def_rise >= 0 AND off_rise + def_rise > 1 THEN 'skipped'
            ELSE 'inconsistent' END AS kind,
       CASE WHEN kind = 'skipped' THEN off_rise + def_rise - 1 ELSE 0 END AS missing_rebounds
FROM rises
