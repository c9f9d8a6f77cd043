"""Statistical models trained on the event catalogue."""
