"""Jobs for the external ID registry, which maps the symbolic ``module.name`` identifiers used in code to records."""
