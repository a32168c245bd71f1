-- Surface of every shape by its kind.
SELECT seq, kind, color,
       CASE kind WHEN 'Square' THEN base * base
                 WHEN 'Circle' THEN pi() * radius * radius
                 WHEN 'Triangle' THEN base * height * 0.5 END AS surface
FROM shapes
