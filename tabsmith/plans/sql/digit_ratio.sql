-- The share of each memo's code points that are decimal digits.
SELECT payment_id,
       len(regexp_extract_all(memo, '\p{Nd}')) / greatest(length(memo), 1) AS digit_ratio
FROM payments
