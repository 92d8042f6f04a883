"""Table readers and tensor file formats."""
