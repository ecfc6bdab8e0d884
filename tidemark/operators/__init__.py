"""DataFrame operators of a history batch: capture, staging, comparison, apply, deletes."""
