-- uses: recommend_alternatives
SELECT score_id, airline_code AS original_airline, fl_number AS original_flight, route, pct AS original_delay_prob,
       flight_date
FROM tile_rows p
WHERE risk_level = 'High'
  AND NOT EXISTS (
      SELECT 1
      FROM recommend_alternatives r
      WHERE r.original_airline = p.airline_code AND r.original_flight = p.fl_number AND r.flight_date = p.flight_date
  )
