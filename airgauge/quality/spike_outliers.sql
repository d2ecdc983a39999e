-- uses: spikes
SELECT * FROM spikes
