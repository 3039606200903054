-- uses: api_flatten
WITH sides AS (
    SELECT response_id, item_no, unnest(['departure', 'arrival']) AS side,
           left(trim(unnest([departure_scheduled, arrival_scheduled]), ' '), 19) AS wall_clock,
           unnest([departure_timezone, arrival_timezone]) AS zone
    FROM api_flatten
), converted AS (
    SELECT response_id, item_no, side,
           CASE WHEN length(wall_clock) = 19
                THEN timezone('UTC', timezone(zones.name, try_strptime(wall_clock, '%Y-%m-%dT%H:%M:%S'))) END AS utc
    FROM sides LEFT JOIN pg_timezone_names() zones ON zones.name = sides.zone
), flights AS (
    SELECT response_id, item_no,
           max(utc) FILTER (side = 'departure') AS departure_utc, max(utc) FILTER (side = 'arrival') AS arrival_utc
    FROM converted
    GROUP BY ALL
)
SELECT *,
       strftime(departure_utc, '%H%M')::INT AS crs_dep_time,
       strftime(arrival_utc, '%H%M')::INT AS crs_arr_time,
       (CASE WHEN crs_dep_time > 0 AND crs_arr_time > 0
             THEN (date_diff('minute', departure_utc, arrival_utc) % 1440 + 1440) % 1440 END)::INT AS elapsed_minutes
FROM flights
