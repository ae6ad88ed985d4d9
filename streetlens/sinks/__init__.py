"""Writers: the partitioned incident table, audit and quarantine tables, CSV
exports, relational copies, output routing and the SQL catalog."""
