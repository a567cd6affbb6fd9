"""Data-quality and privacy checks that loaded data must pass before it is published."""
