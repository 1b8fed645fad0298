"""Training, selection, calibration, persistence and scoring of credit default models."""
