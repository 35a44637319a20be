"""Models trained on analyst labels and historical traffic."""
