"""Scans and sinks: raw extracts, published table sets, Arrow IPC files."""
