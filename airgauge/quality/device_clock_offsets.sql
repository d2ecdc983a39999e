-- uses: clock_offsets
SELECT * FROM clock_offsets
