-- uses: feature_scaling_stats
-- One row: all means and deviations in slot order, and the slot of each 'feature=value' or spare 'feature'.
SELECT list(mean ORDER BY slot) AS means,
       list(std_dev ORDER BY slot) AS deviations,
       map(list(concat_ws('=', feature, category_value) ORDER BY slot), list(slot ORDER BY slot)) AS slots
FROM feature_scaling_stats
