"""Job orchestration: model builds and checks, and the daily pipeline."""
