"""Readers, intake, exports and the trial log."""
