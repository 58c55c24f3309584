WITH s AS (
    SELECT count(passenger_id) AS c1, count(survived) AS c2, count(pclass) AS c3, count(name) AS c4, count(sex) AS c5,
           count(age) AS c6, count(sibsp) AS c7, count(parch) AS c8, count(ticket) AS c9, count(fare) AS c10,
           count(cabin) AS c11, count(embarked) AS c12, count(*) AS row_count
    FROM passenger_manifest
)
SELECT c.position, c.column_name, c.data_type,
       CASE c.position WHEN 1 THEN s.c1 WHEN 2 THEN s.c2 WHEN 3 THEN s.c3 WHEN 4 THEN s.c4 WHEN 5 THEN s.c5 WHEN 6 THEN s.c6
                       WHEN 7 THEN s.c7 WHEN 8 THEN s.c8 WHEN 9 THEN s.c9 WHEN 10 THEN s.c10 WHEN 11 THEN s.c11 ELSE s.c12 END AS non_null,
       s.row_count
FROM (VALUES
  (1, 'passenger_id', 'bigint'), (2, 'survived', 'int'), (3, 'pclass', 'int'), (4, 'name', 'string'), (5, 'sex', 'string'),
  (6, 'age', 'double'), (7, 'sibsp', 'int'), (8, 'parch', 'int'), (9, 'ticket', 'string'), (10, 'fare', 'double'),
  (11, 'cabin', 'string'), (12, 'embarked', 'string')) AS c(position, column_name, data_type)
JOIN s ON TRUE
