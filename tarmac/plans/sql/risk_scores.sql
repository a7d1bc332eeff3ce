-- Likelihood-impact scores of the risk register.
SELECT Risk, L, I, Cat, CAST(L * I AS INTEGER) AS score, L * I / 10 * 6 AS size,
       CASE WHEN L IS NULL OR I IS NULL THEN NULL ELSE L BETWEEN 7 AND 10 AND I BETWEEN 7 AND 10 END AS high_risk
FROM risks
