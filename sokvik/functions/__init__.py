"""Column expressions: the text analysers, page-text cleaning, sort keys, citations and escaping."""
