-- Film ids listed more than once, with their distinct listings.
SELECT movie_id, COUNT(*) AS listings,
       (SELECT COUNT(*) FROM (SELECT DISTINCT title, genres FROM films g WHERE g.movie_id = f.movie_id)) AS variants
FROM films f GROUP BY movie_id HAVING COUNT(*) > 1
