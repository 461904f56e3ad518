"""Table schemas and readers, archive and HTML reading, URL downloads and the document sink."""
