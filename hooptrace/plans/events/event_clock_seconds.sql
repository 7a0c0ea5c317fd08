WITH pieces AS (
    SELECT game_id, eventnum, pctimestring,
           list_transform(
               string_split(pctimestring, ':'),
               lambda piece:
                   try_cast(regexp_extract(piece, '^ *([+-]?[0-9]+)(\.[0-9]+)? *$', 1) AS INT)
           ) AS numbers
    FROM play_by_play
)
SELECT game_id, eventnum, pctimestring, numbers[1]::DOUBLE * 60 + numbers[-1] AS clock_seconds
FROM pieces
