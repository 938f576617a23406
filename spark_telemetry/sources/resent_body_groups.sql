-- (sender, body) pairs received two or more times.
SELECT sender, min(body_id) AS first_body_id, count(*) AS n_copies, min(received_ts) AS first_received,
       max(received_ts) AS last_received
FROM pushed_bodies GROUP BY sender, body HAVING count(*) >= 2
