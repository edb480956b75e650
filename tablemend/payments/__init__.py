"""Jobs for payments and bank data: payment methods, statement import, reconciliation flags and customer notices."""
