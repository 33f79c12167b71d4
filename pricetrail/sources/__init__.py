"""Input tables, the snapshot lake, versioned gold tables and object listings."""
