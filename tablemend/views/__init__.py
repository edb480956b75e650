"""Jobs for UI views and their inheritance hierarchy."""
