"""Writers: partitioned tables, insert-if-absent appends, the outbox."""
