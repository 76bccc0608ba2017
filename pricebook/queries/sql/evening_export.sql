SELECT TIMESTAMP '2021-06-09 12:00:00' AS since, TIMESTAMP '2021-06-15 20:00:00' AS started, true AS at_night
