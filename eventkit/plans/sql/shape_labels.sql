-- 'COLOR Kind (S)' with S written as Java writes a double (plain below 1e7,
-- d.dddE<n> from 1e7 up).
WITH s AS (
  SELECT seq, kind, color,
         CASE kind WHEN 'Square' THEN base * base
                   WHEN 'Circle' THEN pi() * radius * radius
                   WHEN 'Triangle' THEN base * height * 0.5 END AS surface
  FROM shapes),
t AS (SELECT *, CAST(surface AS VARCHAR) AS txt FROM s WHERE surface IS NOT NULL),
d AS (SELECT *, rtrim(replace(txt, '.', ''), '0') AS digits, strpos(txt, '.') - 2 AS e FROM t)
SELECT seq,
       coalesce(color, 'null') || ' ' || kind || ' ('
       || CASE WHEN surface >= 10000000 THEN left(digits, 1) || '.' || CASE WHEN length(digits) > 1 THEN substr(digits, 2) ELSE '0' END || 'E' || CAST(e AS VARCHAR)
               ELSE txt END
       || ')' AS label
FROM d
