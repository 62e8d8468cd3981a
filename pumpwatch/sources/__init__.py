"""Readers and writers: sensor readings, production sheets, well tests and exports."""
