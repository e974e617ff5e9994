-- The share of each memo's code points that are ASCII punctuation, and that are in a chosen set.
SELECT payment_id,
       len(regexp_extract_all(memo, '[[:punct:]]')) / greatest(length(memo), 1) AS punct_ratio,
       (length(memo) - length(translate(memo, '\]^-' || chr(8212) || chr(12290), '')))
           / greatest(length(memo), 1) AS custom_ratio
FROM payments
