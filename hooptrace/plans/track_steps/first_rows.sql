-- uses: zone_distance
SELECT (row_number() OVER (
           ORDER BY player_id, list_position(['slow', 'normal', 'fast'], speed_zone)
       ))::INT AS row_no, *
FROM zone_distance
QUALIFY row_no <= 20
