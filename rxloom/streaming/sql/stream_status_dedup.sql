-- uses: clean_events
SELECT DISTINCT * EXCLUDE (status_id, loaded_at) FROM clean_events
