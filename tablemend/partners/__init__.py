"""Jobs for partners (customers, suppliers and staff): hierarchy, users and groups, and chat channels."""
