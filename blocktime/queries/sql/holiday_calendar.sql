-- uses: dated_records, calendar_days
SELECT flight_date AS calendar_date, is_holiday, is_near_holiday, is_holiday_period
FROM calendar_days
WHERE flight_year BETWEEN (SELECT year(min(flight_date)) FROM dated_records)
                      AND (SELECT year(max(flight_date)) FROM dated_records)
