-- uses: compact_history
SELECT * FROM compact_history
