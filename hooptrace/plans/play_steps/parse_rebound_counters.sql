-- uses: filter_described_events
SELECT game_id, eventnum, player1_id,
       try_cast(regexp_extract(description, 'Off:([0-9]+)', 1) AS INT) AS offensive,
       try_cast(regexp_extract(description, 'Def:([0-9]+)', 1) AS INT) AS defensive
FROM filter_described_events
