WITH days AS (
    SELECT unnest(generate_series(make_date(y - 1, 1, 1), make_date(y + 1, 12, 31), INTERVAL 1 DAY)) AS d
    FROM (SELECT year(max(ts)) AS y FROM energy_readings)
),
named AS (
    SELECT d, isodow(d) > 5 AS weekend, MAP {
        '01-01': 'New Year''s Day', '01-06': 'Epiphany', '05-01': 'Labour Day',
        '05-03': 'Constitution Day', '05-08': 'Victory Day', '07-14': 'Bastille Day',
        '08-15': 'Assumption Day', '10-03': 'German Unity Day', '11-01': 'All Saints'' Day',
        '11-11': 'Independence Day', '12-25': 'Christmas Day', '12-26': 'Second Day of Christmas'
    }[strftime(d, '%m-%d')] AS holiday
    FROM days
)
SELECT d::DATE AS full_date, dayname(d) AS day_of_week, day(d) AS day_of_month, month(d) AS month,
    monthname(d) AS month_name, quarter(d) AS quarter, year(d) AS year,
    ['Winter', 'Spring', 'Summer', 'Autumn'][month(d) % 12 // 3 + 1] AS season,
    if(holiday IS NULL, 'No', 'Yes') AS is_holiday, coalesce(holiday, '') AS holiday_name,
    if(holiday IS NULL, '', 'National') AS holiday_type,
    if(holiday IS NULL AND NOT weekend, 'Yes', 'No') AS is_school_day,
    if(weekend, 'Yes', 'No') AS is_weekend
FROM named
