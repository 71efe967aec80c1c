"""DataFrame operators: record dedup and decode, windows, arrival-order scans, count
windows and triggers, watermarks and lateness, joins, routing and partitioning,
keyed upserts, and user-function operators."""
