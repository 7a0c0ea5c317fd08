-- uses: speed_zone_report
SELECT (row_number() OVER (
           ORDER BY player_id, list_position(['slow', 'normal', 'fast'], speed_zone)
       ))::INT AS row_no, *
FROM speed_zone_report
QUALIFY row_no <= 100
