-- uses: predictions_publish
WITH outcomes AS (
    SELECT airline_code, fl_number, flight_date, score_id, arrival_delay >= 15 AS late
    FROM flight_scores
    WHERE arrival_delay IS NOT NULL AND airline_code <> 'UNKNOWN' AND fl_number <> 0
    QUALIFY row_number() OVER (
        PARTITION BY airline_code, fl_number, flight_date ORDER BY prediction_timestamp DESC, score_id DESC
    ) = 1
)
SELECT p.* EXCLUDE (actual_delayed, label),
       CASE WHEN o.late THEN 'Yes' WHEN NOT o.late THEN 'No' ELSE p.actual_delayed END AS actual_delayed,
       coalesce(p.label, o.late::INT::DOUBLE) AS label, o.score_id AS outcome_score_id
FROM predictions_publish p
LEFT JOIN outcomes o
  ON p.label IS NULL AND o.airline_code = p.airline_code AND o.fl_number = p.fl_number AND o.flight_date = p.flight_date
