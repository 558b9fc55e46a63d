-- The two-sided normal tail of the enclosing query's z, by Simpson's rule on the density.
SELECT sum(if(i = 0, 1, 2 + 2 * (i % 2)) * exp(-((abs(z) + i / 500) ** 2) / 2))
           / 1500 * sqrt(2 / pi())
FROM range(5000) steps (i)
