-- uses: predictions_publish
-- Predictions under short names. The _h columns are percentages in hundredths, whose means round exactly.
SELECT *, probability_delay_in_pct AS pct, delay_risk_in_flight AS risk_level,
       airline_code || fl_number AS flight_number,
       list_position(['High', 'Medium', 'Low'], delay_risk_in_flight)::INT AS risk_order,
       (probability_delay_in_pct * 100)::DOUBLE AS in_h, (probability_delay_pre_pct * 100)::DOUBLE AS pre_h,
       (rf_in_pct * 100)::DOUBLE AS rf_h, (gbt_in_pct * 100)::DOUBLE AS gbt_h
FROM predictions_publish
