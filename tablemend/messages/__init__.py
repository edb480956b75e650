"""Jobs for chat and ticket messages and their ratings. Messages may be duplicated; duplicates share the same id."""
