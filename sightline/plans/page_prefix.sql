SELECT * FROM kept_pages
