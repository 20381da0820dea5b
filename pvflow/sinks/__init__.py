"""Writers: wide-column snapshots, keyed JDBC upserts, partition commit, text."""
