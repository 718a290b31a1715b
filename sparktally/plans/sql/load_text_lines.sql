-- The text files read back equal the book lines table.
SELECT book, line_offset, line FROM book_lines
