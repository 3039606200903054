WITH bins AS (
    SELECT unnest(['dep_delay', 'arr_delay']) AS measure, n::INT AS bin_no,
           (5 * n - 55)::DOUBLE AS bin_start, (5 * n - 50)::DOUBLE AS bin_end
    FROM range(1, 61) AS t(n)
), delays AS (
    SELECT unnest(['dep_delay', 'arr_delay']) AS measure, unnest([dep_delay, arr_delay]) AS x FROM flight_records
)
SELECT bins.*, count(x) AS flight_count
FROM bins
LEFT JOIN delays ON bins.measure = delays.measure AND x >= bin_start AND (x < bin_end OR (bin_no = 60 AND x = 250))
GROUP BY ALL
