"""Load downloaded files into typed tables and quarantine unreadable input."""
