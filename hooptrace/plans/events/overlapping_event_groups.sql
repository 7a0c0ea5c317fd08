WITH RECURSIVE clips AS (
    SELECT DISTINCT game_id, event_id, frame_seq FROM moments WHERE event_id IS NOT NULL
),
links AS (
    SELECT DISTINCT game_id, a.event_id, b.event_id AS other
    FROM clips a JOIN clips b USING (game_id, frame_seq)
),
reached AS (
    SELECT * FROM links
    UNION
    SELECT r.game_id, r.event_id, l.other
    FROM reached r JOIN links l ON l.game_id = r.game_id AND l.event_id = r.other
),
members AS (SELECT game_id, event_id, min(other) AS group_event_id FROM reached GROUP BY ALL)
SELECT *
FROM members
JOIN (
    SELECT game_id, group_event_id,
           count(DISTINCT event_id) AS group_events, count(DISTINCT frame_seq) AS group_frames,
           min(frame_seq) AS first_frame, max(frame_seq) AS last_frame
    FROM members JOIN clips USING (game_id, event_id)
    GROUP BY ALL
) USING (game_id, group_event_id)
