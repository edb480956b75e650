"""Jobs for saved filters, whose domains and action references become stale when fields and actions are renamed."""
