"""Database-level jobs that restore, sanitize, validate, compare and publish snapshots."""
