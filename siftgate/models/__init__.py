"""Models trained on records and previous verdicts to complement the fixed rules."""
