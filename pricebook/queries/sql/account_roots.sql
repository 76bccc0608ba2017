SELECT st, any_value(ancestor) FILTER (is_root) AS root_account, any_value(distance) FILTER (is_root) AS depth,
       NOT bool_or(is_root) AS cyclic
FROM ${account_paths}
GROUP BY st
