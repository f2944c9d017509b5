"""Sources: the project's tables with declared schemas, landed files cut into
lines or records, and replaying a table as an arrival-ordered file stream."""
