"""Sales fact table and management report sheets."""
