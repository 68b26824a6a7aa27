WITH pos AS (SELECT * FROM clean WHERE value > 0),
m AS (SELECT substance, median(value) AS median FROM pos GROUP BY substance),
d AS (SELECT p.*, m.median, abs(p.value - m.median) AS dev FROM pos p JOIN m USING (substance)),
mad AS (SELECT substance, median(dev) AS mad FROM d GROUP BY substance)
SELECT d.source_file, d.line_no, d.substance, d.value, d.median, mad.mad FROM d JOIN mad USING (substance)
WHERE mad.mad > 0 AND d.dev > 10 * mad.mad
