"""Models trained on the history and the published places."""
