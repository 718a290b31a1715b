-- Users registered more than once, with their distinct profiles.
SELECT user_id, COUNT(*) AS registrations,
       (SELECT COUNT(*) FROM (SELECT DISTINCT gender, age, occupation, zip FROM raters g
                              WHERE g.user_id = r.user_id)) AS variants
FROM raters r GROUP BY user_id HAVING COUNT(*) > 1
