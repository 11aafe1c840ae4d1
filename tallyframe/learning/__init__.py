"""Models trained on accounting data and manual reviews."""
