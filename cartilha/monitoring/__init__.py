"""Audit logging, plus operational reports and alerts built from the audit log and the event feed."""
