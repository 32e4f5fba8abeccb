"""Row-level transformations implemented as column expressions."""
