SELECT count(*) AS total_flights,
       count(*) FILTER (arr_delay > 0 AND NOT isnan(arr_delay)) AS delayed_flights,
       (round(10000 * delayed_flights / nullif(total_flights, 0)) / 100)::DECIMAL(5, 2) AS delayed_pct
FROM flight_records
