-- Books finished in October 2024.
SELECT title, author, date_finished FROM books_read WHERE strftime(date_finished, '%Y-%m') = '2024-10'
