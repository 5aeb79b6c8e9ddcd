"""Jobs over a folder of tables, replica tables and the incremental, multi-recipient and replayed syncs."""
