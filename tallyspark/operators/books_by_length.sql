-- All books, longest first.
SELECT title, author, pages, rating FROM books_read ORDER BY pages DESC NULLS FIRST, title
