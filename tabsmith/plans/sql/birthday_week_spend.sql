-- Spending and label rate per segment and week before the payer's birthday.
WITH birthdays AS (
    SELECT payments.*, segment, birthdate,
           (birthdate + to_years(year(datestamp) - year(birthdate)))::DATE AS this_year,
           (birthdate + to_years(year(datestamp) - year(birthdate) + 1))::DATE AS next_year
    FROM payments LEFT JOIN parties USING (prty_id)
), weeks AS (
    SELECT *, if(birthdate IS NULL, -1,
                 (if(this_year >= datestamp, this_year, next_year) - datestamp) // 7) AS week
    FROM birthdays
)
SELECT segment, least(week, 5)::INTEGER AS weeks_before,
       count(*) AS n_payments, count(DISTINCT prty_id) AS n_parties,
       avg(amount) FILTER (isfinite(amount)) AS mean_amount,
       avg(label) FILTER (label IN (0, 1)) AS label_rate
FROM weeks WHERE week >= 0
GROUP BY ALL
