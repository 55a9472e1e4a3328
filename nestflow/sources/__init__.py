"""Reading and writing the job's tables: sources, change log, cursors, outbox, document store."""
