-- uses: recommend_alternatives
SELECT airline_name, airline_code || fl_number AS flight, route, p.flight_date, pct AS delay_prob, risk_level AS risk,
       CASE WHEN count(recommendation_rank) > 0 THEN 'Yes' ELSE 'No' END AS has_alternatives,
       count(recommendation_rank) AS num_alternatives, min(alternative_delay_prob) AS best_alternative_prob
FROM tile_rows p
LEFT JOIN recommend_alternatives r
  ON r.original_airline = p.airline_code AND r.original_flight = p.fl_number AND r.flight_date = p.flight_date
GROUP BY airline_name, airline_code, fl_number, route, p.flight_date, pct, risk_level
