"""Sources: landed tables, body validation and parsing, homepage tokens, requests, fetching, I/O."""
