-- Mean of the known ratings and number of books per category.
SELECT category, CAST(SUM(rating) AS DOUBLE) / NULLIF(COUNT(rating), 0) AS avg_rating, COUNT(*) AS book_count
FROM books_read GROUP BY category
