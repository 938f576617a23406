-- obs_id values delivered more than once.
SELECT obs_id, any_value(source) AS source, count(*) AS copies
FROM observations GROUP BY obs_id HAVING count(*) >= 2
