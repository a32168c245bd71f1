-- Squares that are blue, compared exactly.
SELECT seq, kind, color, base, height, radius FROM shapes WHERE kind = 'Square' AND color = 'BLUE'
