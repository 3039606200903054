-- uses: api_response_audit
WITH items AS (
    SELECT response_id, fetched_at, unnest(range(1, flight_count + 1)) AS item_no,
           unnest(json_extract(document, '$.data[*]')) AS item
    FROM response_documents JOIN api_response_audit USING (response_id, fetched_at)
    WHERE outcome = 'ok'
)
SELECT response_id, item_no::INT AS item_no, fetched_at,
       item ->> '$.flight_date' AS flight_date,
       item ->> '$.flight_status' AS flight_status,
       item ->> '$.airline.name' AS airline_name,
       item ->> '$.airline.iata' AS airline_iata,
       item ->> '$.flight.number' AS flight_number,
       item ->> '$.flight.iata' AS flight_iata,
       item ->> '$.departure.iata' AS departure_iata,
       item ->> '$.departure.timezone' AS departure_timezone,
       item ->> '$.departure.scheduled' AS departure_scheduled,
       item ->> '$.departure.estimated' AS departure_estimated,
       item ->> '$.departure.actual' AS departure_actual,
       try_cast(regexp_extract(item ->> '$.departure.delay', '^[-+0-9.eE ]+$') AS DOUBLE) AS departure_delay,
       item ->> '$.arrival.iata' AS arrival_iata,
       item ->> '$.arrival.timezone' AS arrival_timezone,
       item ->> '$.arrival.scheduled' AS arrival_scheduled,
       try_cast(regexp_extract(item ->> '$.arrival.delay', '^[-+0-9.eE ]+$') AS DOUBLE) AS arrival_delay
FROM items
