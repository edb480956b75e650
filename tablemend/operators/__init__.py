"""Table operators independent of the ERP schema: joins, updates, numbering, hierarchies and comparisons."""
