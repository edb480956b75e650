"""Jobs for multilingual text: mail template language maps and translations stored as rows."""
