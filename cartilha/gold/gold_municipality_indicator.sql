-- uses: indicators_per_load
-- omits: updated_at
SELECT * EXCLUDE (load) FROM indicators_per_load WHERE load = 'all'
