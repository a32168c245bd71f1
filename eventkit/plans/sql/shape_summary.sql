-- Shapes, total and largest surface per kind and colour.
WITH s AS (
  SELECT kind, color,
         CASE kind WHEN 'Square' THEN base * base
                   WHEN 'Circle' THEN pi() * radius * radius
                   WHEN 'Triangle' THEN base * height * 0.5 END AS surface
  FROM shapes)
SELECT kind, color, count(*) AS n_shapes, sum(surface) AS total_surface, max(surface) AS max_surface
FROM s GROUP BY kind, color
