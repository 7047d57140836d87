-- uses: dated_readings
SELECT coverage.borough, dated_readings.*
FROM dated_readings
JOIN (
    VALUES ('Manhattan', 'Manhattan'), ('Manhattan', 'Bronx'), ('Queens', 'Queens'), ('Queens', 'Brooklyn'),
        ('Staten Island', 'Staten Island')
) AS coverage (station_name, borough) USING (station_name)
