"""Table readers, storage, physical layouts and exports."""
