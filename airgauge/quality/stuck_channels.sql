-- uses: frozen_runs
SELECT * EXCLUDE (members) FROM frozen_runs
