"""Management KPIs. Each is defined in a Spark SQL file under ``definitions`` that analysts can read and edit."""
