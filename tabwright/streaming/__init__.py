"""Restartable streaming jobs that update tables as deliveries arrive."""
