-- In which of the five weeks before the payer's next birthday each payment was made.
WITH birthdays AS (
    SELECT payments.*, birthdate,
           (birthdate + to_years(year(datestamp) - year(birthdate)))::DATE AS this_year,
           (birthdate + to_years(year(datestamp) - year(birthdate) + 1))::DATE AS next_year
    FROM payments LEFT JOIN parties USING (prty_id)
), weeks AS (
    SELECT *, if(birthdate IS NULL, -1,
                 (if(this_year >= datestamp, this_year, next_year) - datestamp) // 7) AS week
    FROM birthdays
)
SELECT payment_id, if(week IS NULL, NULL, [(week = w)::INTEGER FOR w IN range(5)]) AS flags
FROM weeks
