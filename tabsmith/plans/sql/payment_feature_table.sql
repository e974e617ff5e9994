-- Each payment with its payer's attributes, text ratios and birthday-week flags.
WITH birthdays AS (
    SELECT payments.*, segment, tenure_months, birthdate,
           (birthdate + to_years(year(datestamp) - year(birthdate)))::DATE AS this_year,
           (birthdate + to_years(year(datestamp) - year(birthdate) + 1))::DATE AS next_year
    FROM payments LEFT JOIN parties USING (prty_id)
), weeks AS (
    SELECT *, if(birthdate IS NULL, -1,
                 (if(this_year >= datestamp, this_year, next_year) - datestamp) // 7) AS week
    FROM birthdays
)
SELECT payment_id, datestamp, amount, label, segment, tenure_months,
       len(regexp_extract_all(memo, '\p{Nd}')) / greatest(length(memo), 1) AS digit_ratio,
       len(regexp_extract_all(memo, '[[:punct:]]')) / greatest(length(memo), 1) AS punct_ratio,
       (week = 0)::INTEGER AS week_0, (week = 1)::INTEGER AS week_1, (week = 2)::INTEGER AS week_2,
       (week = 3)::INTEGER AS week_3, (week = 4)::INTEGER AS week_4
FROM weeks
