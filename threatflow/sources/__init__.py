"""The input tables and the tables that the jobs maintain."""
