"""Quarantine storage, replay and reporting for rejected records."""
