"""Product title analysis: the effects of name cleaning, and entity resolution across titles."""
