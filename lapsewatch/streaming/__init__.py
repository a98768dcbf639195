"""Jobs that incrementally update tables as requests, log entries and orders arrive."""
