-- Every account with every account above it, one step at a time. Itself is at distance 0.
WITH RECURSIVE parents AS (
    SELECT aban8 AS st, min(aban81) AS parent
    FROM address_book WHERE aban81 <> aban8 AND aban81 IN (SELECT aban8 FROM address_book) GROUP BY aban8
), paths(st, ancestor, distance, seen) AS (
    SELECT DISTINCT aban8, aban8, 0, []::BIGINT[] FROM address_book WHERE aban8 IS NOT NULL
    UNION ALL
    SELECT paths.st, parent, distance + 1, list_append(seen, parent)
    FROM paths JOIN parents ON parents.st = ancestor
    WHERE NOT list_contains(seen, parent)
)
SELECT st, ancestor, distance, ancestor NOT IN (SELECT st FROM parents) AS is_root FROM paths
