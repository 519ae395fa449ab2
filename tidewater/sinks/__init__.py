"""Writers: files, catalog and lake tables, exports and the replay-safe fan-out."""
