-- uses: api_flatten
WITH checked AS (
    SELECT request_id, upper(trim(flight_iata, ' ')) AS requested_flight, trim(flight_date, ' ') AS requested_date,
           response_id
    FROM lookup_requests
    WHERE upper(trim(lookup_mode, ' ')) = 'API' AND length(requested_flight) >= 3 AND requested_date <> ''
)
SELECT checked.*, count(item_no) AS flights_returned
FROM checked LEFT JOIN api_flatten f ON f.response_id = checked.response_id
GROUP BY ALL
HAVING count(*) FILTER (
    (contains(upper(flight_iata), requested_flight) OR contains(upper(flight_number), requested_flight))
    AND length(requested_date) = 10
    AND requested_date IN (departure_scheduled[:10], departure_estimated[:10], departure_actual[:10], flight_date[:10])
) = 0
