-- Raw scores with each phase's mean of its non-null probabilities.
SELECT *, list_avg([prob_rf_pre, prob_gbt_pre]) AS prob_pre, list_avg([prob_rf_in, prob_gbt_in]) AS prob_in
FROM flight_scores
