SELECT request_id, CASE WHEN missing_fields <> '' THEN 'missing_fields' ELSE 'bad_date' END AS reason, missing_fields
FROM (
    SELECT request_id, trim(flight_date, ' ') AS typed_date,
           concat_ws(',',
               CASE WHEN coalesce(trim(flight_date, ' '), '') = '' THEN 'flight_date' END,
               CASE WHEN coalesce(trim(airline_iata, ' '), '') = '' THEN 'airline_iata' END,
               CASE WHEN coalesce(trim(origin_airport, ' '), '') = '' THEN 'origin_airport' END,
               CASE WHEN coalesce(trim(dest_airport, ' '), '') = '' THEN 'dest_airport' END
           ) AS missing_fields
    FROM lookup_requests
    WHERE upper(trim(lookup_mode, ' ')) IS DISTINCT FROM 'API'
)
WHERE missing_fields <> '' OR length(typed_date) <> 10 OR try_cast(typed_date AS DATE)::VARCHAR IS DISTINCT FROM typed_date
