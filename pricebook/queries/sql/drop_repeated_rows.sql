SELECT * FROM quote_line
EXCEPT
(SELECT * FROM quote_line EXCEPT ALL SELECT DISTINCT * FROM quote_line)
