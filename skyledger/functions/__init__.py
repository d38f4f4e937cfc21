"""Column functions: text cleaning, key building, time parsing and JSON field extraction."""
