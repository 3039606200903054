-- uses: predictions_publish
WITH hundredths AS (
    SELECT (rf_pre_pct * 100)::DOUBLE AS rf, (gbt_pre_pct * 100)::DOUBLE AS gbt,
           (probability_delay_pre_pct * 100)::DOUBLE AS ensemble
    FROM predictions_publish
)
SELECT unnest(['Random Forest', 'GBT', 'Ensemble']) AS model,
       (round(unnest([avg(rf), avg(gbt), avg(ensemble)])) / 100)::DECIMAL(5, 2) AS avg_delay_prob,
       (round(unnest([stddev_samp(rf), stddev_samp(gbt), stddev_samp(ensemble)])) / 100)::DECIMAL(5, 2) AS std_dev
FROM hundredths
