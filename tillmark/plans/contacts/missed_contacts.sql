-- uses: contact_distance_scores, contact_rows
SELECT DISTINCT contact_id, r.play, r.step, entity_1, entity_2, a.sample_ts, a.jersey AS jersey_1,
       b.jersey AS jersey_2, score, score > 0.35 AS caught_at_035
FROM contact_distance_scores s
JOIN contact_rows r USING (contact_id)
JOIN tracking a ON a.play = r.play AND a.step = r.step AND a.entity_id = entity_1
JOIN tracking b ON b.play = r.play AND b.step = r.step AND b.entity_id = entity_2
WHERE s.contact = 1 AND score <= 0.5
