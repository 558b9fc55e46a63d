-- The two-sided Student tail of the enclosing query's t and degrees_of_freedom. As a function of
-- the angle atan(t / sqrt(degrees)), the density is a power of the cosine. It is integrated in
-- strips by the two-point Gauss rule.
SELECT (pi() / 2 - any_value(angle)) / (pi() / 2)
       * sum(cos(angle + (pi() / 2 - angle) * share) ** (degrees_of_freedom - 1))
       / sum(cos(pi() / 2 * share) ** (degrees_of_freedom - 1))
FROM (
    SELECT atan(abs(t) / sqrt(degrees_of_freedom)) AS angle,
           (i // 2 + 0.5 + (i % 2 - 0.5) / sqrt(3)) / 20000 AS share
    FROM range(40000) points (i)
)
