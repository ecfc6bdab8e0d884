"""Readers for the load inputs and the control (watermark) table."""
