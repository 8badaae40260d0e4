-- Rows of each report over the books that keep every declared rule, and the number of the others.
WITH log AS (
  SELECT *, length(title) <= 200 AND length(author) <= 100 AND COALESCE(length(category) <= 50, TRUE)
         AND COALESCE(pages > 0, TRUE) AND COALESCE(rating BETWEEN 0 AND 5, TRUE) AS fine
  FROM books_read
), good AS (SELECT * FROM log WHERE fine)
SELECT 'books_top_rated' AS table_name, COUNT(*) AS row_count FROM good WHERE rating > 4.0
UNION ALL SELECT 'books_by_category', COUNT(*) FROM (SELECT DISTINCT category FROM good)
UNION ALL SELECT 'books_by_length', COUNT(*) FROM good
UNION ALL SELECT 'books_finished_in', COUNT(*) FROM good WHERE strftime(date_finished, '%Y-%m') = '2024-10'
UNION ALL SELECT 'books_category_or_rating', COUNT(*) FROM good WHERE category = 'Machine Learning' OR rating > 4.5
UNION ALL SELECT 'rejected_books', COUNT(*) FROM log WHERE NOT fine
