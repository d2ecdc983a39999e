-- uses: score_rows
SELECT * FROM score_rows
