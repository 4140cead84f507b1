-- uses: pair_features
SELECT contact_id, contact, round(1 / (1 + dist ** 2), 4)::DECIMAL(5, 4) AS score, (score > 0.35)::INT AS predicted
FROM pair_features
WHERE dist IS NOT NULL
