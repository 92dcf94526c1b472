SELECT *, if(delta_pp IS NULL, 'no_data', if(delta_pp < -0.5, 'red', 'green')) AS trend
FROM delta_vs_baseline
WHERE metric = 'Overall'
