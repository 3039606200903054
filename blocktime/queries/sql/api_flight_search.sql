-- uses: api_flatten
WITH searches AS (
    SELECT DISTINCT upper(trim(coalesce(COLUMNS(['airline_iata', 'origin_airport', 'dest_airport']), ''), ' '))
    FROM lookup_requests
    WHERE upper(trim(lookup_mode, ' ')) = 'API'
)
SELECT s.airline_iata, s.origin_airport, s.dest_airport,
       (row_number() OVER (
           PARTITION BY s.airline_iata, s.origin_airport, s.dest_airport
           ORDER BY fetched_at DESC, response_id DESC, item_no
       ))::INT AS result_rank,
       response_id, item_no, flight_iata, flight_date
FROM searches s
JOIN api_flatten f
  ON s.airline_iata IN ('', upper(trim(f.airline_iata, ' ')))
 AND s.origin_airport IN ('', upper(trim(f.departure_iata, ' ')))
 AND s.dest_airport IN ('', upper(trim(f.arrival_iata, ' ')))
QUALIFY result_rank <= 100
