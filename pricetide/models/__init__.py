"""Machine learning jobs for title matching, translation, categorization and price prediction."""
