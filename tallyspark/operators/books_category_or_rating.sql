-- Machine-learning books and books rated above 4.5.
SELECT title, author, category, rating FROM books_read WHERE category = 'Machine Learning' OR rating > 4.5
