"""Column helpers: parsing, calendar and numeric expressions."""
