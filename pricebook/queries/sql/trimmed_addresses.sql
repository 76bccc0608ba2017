SELECT aban8 AS st, aban81 AS parent, trim(abat1, ' ') AS status FROM address_book
