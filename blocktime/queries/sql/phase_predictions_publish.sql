-- uses: ensemble_scores
SELECT score_id, flight_phase, airline_name, airline_code, fl_number, origin_airport_code, destination_airport_code,
       flight_date, dep_delay, p AS delay_probability,
       CASE WHEN p > 0.5 THEN 'Delayed' ELSE 'On-Time' END AS predicted_delay,
       CASE WHEN p >= 0.75 THEN 'High Risk' WHEN p >= 0.5 THEN 'Medium Risk' WHEN p >= 0.25 THEN 'Low Risk'
            ELSE 'Very Low Risk' END AS risk_category,
       'ensemble_v1' AS model_version, prediction_timestamp
FROM (
    SELECT *, unnest(['pre', 'in']) AS flight_phase, unnest([coalesce(prob_pre, 0), coalesce(prob_in, 0)]) AS p
    FROM ensemble_scores
)
