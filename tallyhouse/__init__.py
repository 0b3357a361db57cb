"""Spark jobs for registers, panels, lab records, questionnaires and device telemetry."""

__version__ = "0.1.0"
