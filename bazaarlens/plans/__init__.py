"""Jobs over a folder of raw tables: reports, stored tables and the report suite."""
