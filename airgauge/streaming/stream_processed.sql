-- uses: scheduled_score_rows
SELECT * FROM scheduled_score_rows
