SELECT * FROM daily_scorecard
