-- Every slot of each complete party's standardized, dummy-coded vector, by name.
WITH complete AS (
    SELECT *, income AS x_income, tenure_months::DOUBLE AS x_tenure, credit_score AS x_score
    FROM parties
    WHERE isfinite(income) AND isfinite(credit_score)
      AND COLUMNS(['tenure_months', 'has_loan', 'is_paperless', 'segment']) IS NOT NULL
), segments AS (
    SELECT segment, (row_number() OVER (ORDER BY count(*) DESC, segment) - 1)::INTEGER AS i
    FROM complete WHERE segment IS NOT NULL GROUP BY segment
), scaled AS (
    SELECT prty_id, has_loan, is_paperless, segment,
           if(min(COLUMNS('^x_')) OVER () < max(COLUMNS('^x_')) OVER (),
              (COLUMNS('^x_') - avg(COLUMNS('^x_')) OVER ()) / stddev_samp(COLUMNS('^x_')) OVER (),
              0),
           (SELECT array_pop_back(list(segment ORDER BY i)) FROM segments) AS coded
    FROM complete
), vectors AS (
    SELECT prty_id,
           ['income', 'tenure_months', 'credit_score', 'has_loan', 'is_paperless']
               || ['segment=' || level FOR level IN coded] AS features,
           [x_income, x_tenure, x_score, has_loan, is_paperless::DOUBLE]
               || [(level = segment)::DOUBLE FOR level IN coded] AS numbers
    FROM scaled
)
SELECT prty_id, unnest(range(len(features)))::INTEGER AS slot, unnest(features) AS feature,
       unnest(numbers) AS value
FROM vectors
