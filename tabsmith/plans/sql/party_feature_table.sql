-- Payment features rolled up to one row per party.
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
SELECT parties.prty_id, parties.label, count(payment_id) AS n_payments,
       avg(amount) FILTER (isfinite(amount)) AS mean_amount,
       avg(len(regexp_extract_all(memo, '\p{Nd}')) / greatest(length(memo), 1))
           AS mean_digit_ratio,
       avg(len(regexp_extract_all(memo, '[[:punct:]]')) / greatest(length(memo), 1))
           AS mean_punct_ratio,
       [count(*) FILTER (week = 0), count(*) FILTER (week = 1), count(*) FILTER (week = 2),
        count(*) FILTER (week = 3), count(*) FILTER (week = 4)] AS week_counts
FROM parties LEFT JOIN weeks USING (prty_id)
GROUP BY parties.prty_id, parties.label
