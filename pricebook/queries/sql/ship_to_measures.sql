-- What the segments are learned from.
SELECT st, count(*) AS row_count, count(DISTINCT (quote_type, quote_number)) AS quote_count,
       avg((fixed_price IS NOT NULL)::INT) AS fixed_share, avg((quote_type = 'F')::INT) AS parent_share
FROM ${stored_quotes}
GROUP BY st
