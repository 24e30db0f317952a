"""Table readers, the provider fetch and the CSV upload parser."""
