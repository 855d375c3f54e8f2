"""Sources and sinks: table scans, API payload decoding, page fetching and versioned storage."""
