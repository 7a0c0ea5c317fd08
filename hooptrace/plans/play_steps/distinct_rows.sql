-- uses: join_event_actor
SELECT DISTINCT * FROM join_event_actor
