-- Every day from 1900 to 2099 with its calendar features, by testing each day against the holiday rules.
WITH days AS (
    SELECT d::DATE AS d, month(d) AS m, day(d) AS dom, isodow(d) AS dow, (day(d) + 6) // 7 AS nth
    FROM range(DATE '1899-12-01', DATE '2100-02-01', INTERVAL 1 DAY) AS t(d)
), named AS (
    SELECT *,
           (m, dom) IN ((1, 1), (7, 4), (11, 11), (12, 25))
           OR (m = 6 AND dom = 19 AND year(d) >= 2021)
           OR (dow = 1 AND ((m, nth) IN ((1, 3), (2, 3), (9, 1), (10, 2)) OR (m = 5 AND month(d + 7) = 6)))
           OR (dow = 4 AND m = 11 AND nth = 4) AS is_named
    FROM days
), observed AS (
    SELECT *,
           is_named OR (dow = 5 AND lead(is_named) OVER w) OR (dow = 1 AND lag(is_named) OVER w) AS is_holiday
    FROM named
    WINDOW w AS (ORDER BY d)
)
SELECT d AS flight_date,
       m::INT AS flight_month,
       year(d)::INT AS flight_year,
       (dayofweek(d) + 1)::INT AS day_of_week,
       week(d)::INT AS week_of_year,
       dom::INT AS day_of_month,
       quarter(d)::INT AS quarter,
       CASE WHEN m IN (12, 1, 2) THEN 'Winter' WHEN m <= 5 THEN 'Spring' WHEN m <= 8 THEN 'Summer' ELSE 'Fall' END AS season,
       dow >= 6 AS is_weekend,
       is_holiday,
       bool_or(is_holiday) OVER (ORDER BY d ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING) AS is_near_holiday,
       bool_or(is_holiday) OVER (ORDER BY d ROWS BETWEEN 7 PRECEDING AND 7 FOLLOWING) AS is_holiday_period
FROM observed
